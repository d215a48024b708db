-- uses: clean_rows
-- The whole Type 2 history, with the previous and next versions found by
-- correlated lookups instead of lag/lead.
, winners AS (
  SELECT property_id, date_recorded, arg_max(serial_number, ingest_seq) AS w_serial,
         arg_max(sales_ratio, ingest_seq) AS w_ratio,
         arg_max(assessed_value, ingest_seq) AS w_assessed,
         arg_max(sale_amount, ingest_seq) AS w_sale
  FROM clean WHERE is_last_update
  GROUP BY property_id, date_recorded
),
history AS (
  SELECT
    c.property_id,
    c.date_recorded AS initial_date,
    (SELECT min(n.date_recorded) FROM clean n
      WHERE n.property_id = c.property_id AND n.date_recorded > c.date_recorded) AS next_date,
    c.serial_number,
    [{'assessed_value': c.assessed_value, 'sale_amount': c.sale_amount, 'sales_ratio': c.sales_ratio}] AS sales_info,
    p.w_serial AS prev_serial,
    p.w_ratio AS prev_ratio,
    p.w_assessed AS prev_assessed,
    p.w_sale AS prev_sale,
    p.date_recorded AS prev_date,
    c.is_last_update,
    c.ingest_seq,
    c.assessed_value, c.sale_amount, c.sales_ratio
  FROM clean c
  LEFT JOIN winners p
    ON p.property_id = c.property_id
   AND p.date_recorded = (SELECT max(q.date_recorded) FROM winners q
                          WHERE q.property_id = c.property_id AND q.date_recorded < c.date_recorded)
),
sales_dim AS (
  SELECT property_id, initial_date,
         CASE WHEN is_last_update THEN coalesce(CAST(next_date - 1 AS DATE), DATE '9999-12-31')
              ELSE initial_date END AS end_date,
         serial_number, sales_info, is_last_update, ingest_seq, next_date,
         prev_date, prev_serial, prev_ratio, prev_assessed, prev_sale,
         assessed_value, sale_amount, sales_ratio,
         coalesce(prev_date IS NOT NULL AND serial_number <> prev_serial, false) AS is_change_agency,
         coalesce(sales_ratio > prev_ratio, false) AS is_positive_ratio,
         coalesce(sales_ratio < prev_ratio, false) AS is_negative_ratio,
         assessed_value IS NULL OR sale_amount IS NULL OR sales_ratio IS NULL AS is_not_ready
  FROM history
)
