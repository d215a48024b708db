-- uses: clean_rows, sales_history
SELECT property_id, initial_date, end_date, serial_number, sales_info, is_change_agency, is_positive_ratio,
       is_negative_ratio, is_not_ready
FROM sales_dim
