-- uses: history_state
SELECT b.ingest_seq, b.property_id, b.serial_number, p.initial_date AS prev_initial_date,
       p.end_date AS prev_end_date, p.serial_number AS prev_serial_number,
       p.sales_info[1].sales_ratio AS prev_sales_ratio
FROM batch b LEFT JOIN prev p ON p.property_id = b.property_id
