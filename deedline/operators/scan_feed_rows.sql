-- uses: clean_rows
SELECT ingest_seq, fetch_day, serial_number, list_year, date_recorded, town, address, assessed_value,
       sale_amount, sales_ratio, property_type, residential_type, non_use_code, assessor_remarks,
       opm_remarks, location
FROM scanned
