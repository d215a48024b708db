-- uses: history_state
, whole AS (SELECT property_id, initial_date, end_date, serial_number, sales_info, is_change_agency, is_positive_ratio, is_negative_ratio, is_not_ready FROM closed UNION ALL SELECT property_id, initial_date, end_date, serial_number, sales_info, is_change_agency, is_positive_ratio, is_negative_ratio, is_not_ready FROM inserted),
contested AS (
  SELECT DISTINCT property_id FROM whole
  GROUP BY property_id, initial_date, end_date HAVING count(*) > 1
)
SELECT property_id, initial_date,
       CASE WHEN property_id IN (SELECT property_id FROM contested)
             AND serial_number IN (SELECT serial_number FROM losers)
            THEN initial_date ELSE end_date END AS end_date,
       serial_number, sales_info, is_change_agency, is_positive_ratio, is_negative_ratio, is_not_ready
FROM inserted
