-- uses: clean_rows
SELECT ingest_seq, property_id, date_recorded, serial_number, assessed_value IS NULL AS no_assessed,
       sale_amount IS NULL AS no_sale, sales_ratio IS NULL AS no_ratio
FROM clean WHERE assessed_value IS NULL OR sale_amount IS NULL OR sales_ratio IS NULL
