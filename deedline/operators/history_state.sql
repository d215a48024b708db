-- uses: clean_rows, sales_history, busiest_day
-- The history as stored before the busiest day, that day's batch, each
-- property's previous version and the versions the batch inserts.
, state AS (
  SELECT property_id, initial_date,
         CASE WHEN is_last_update THEN
           CASE WHEN next_date IS NULL OR next_date >= (SELECT d FROM busiest) THEN DATE '9999-12-31'
                ELSE CAST(next_date - 1 AS DATE) END
         ELSE initial_date END AS end_date,
         serial_number, sales_info, is_change_agency, is_positive_ratio, is_negative_ratio, is_not_ready
  FROM sales_dim WHERE initial_date < (SELECT d FROM busiest)
),
batch AS (SELECT * FROM clean WHERE date_recorded = (SELECT d FROM busiest)),
prev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id
                                 ORDER BY initial_date DESC, end_date DESC, serial_number DESC) AS rn
    FROM state
  ) WHERE rn = 1
),
inserted AS (
  SELECT b.property_id, b.date_recorded AS initial_date, DATE '9999-12-31' AS end_date, b.serial_number,
         [{'assessed_value': b.assessed_value, 'sale_amount': b.sale_amount, 'sales_ratio': b.sales_ratio}] AS sales_info,
         coalesce(p.property_id IS NOT NULL AND b.serial_number <> p.serial_number, false) AS is_change_agency,
         coalesce(b.sales_ratio > p.sales_info[1].sales_ratio, false) AS is_positive_ratio,
         coalesce(b.sales_ratio < p.sales_info[1].sales_ratio, false) AS is_negative_ratio,
         b.assessed_value IS NULL OR b.sale_amount IS NULL OR b.sales_ratio IS NULL AS is_not_ready
  FROM batch b LEFT JOIN prev p ON p.property_id = b.property_id
),
closed AS (
  SELECT property_id, initial_date,
         CASE WHEN end_date = DATE '9999-12-31' AND property_id IN (SELECT property_id FROM batch)
              THEN CAST((SELECT d FROM busiest) - 1 AS DATE) ELSE end_date END AS end_date,
         serial_number, sales_info, is_change_agency, is_positive_ratio, is_negative_ratio, is_not_ready
  FROM state
),
losers AS (SELECT serial_number, property_id FROM batch WHERE NOT is_last_update)
