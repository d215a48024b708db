-- uses: history_state
SELECT property_id, initial_date, end_date, serial_number, sales_info, is_change_agency, is_positive_ratio, is_negative_ratio, is_not_ready FROM state WHERE property_id IN (SELECT property_id FROM batch)
