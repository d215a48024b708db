-- uses: history_state
SELECT property_id, initial_date,
       CASE WHEN EXISTS (SELECT 1 FROM losers l
                         WHERE l.serial_number = i.serial_number AND l.property_id = i.property_id)
            THEN initial_date ELSE end_date END AS end_date,
       serial_number, sales_info, is_change_agency, is_positive_ratio, is_negative_ratio, is_not_ready
FROM inserted i
