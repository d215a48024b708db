-- uses: clean_rows, sales_history
, changes AS (
  SELECT serial_number, initial_date - prev_date AS days,
         (CAST(sales_ratio AS DOUBLE) - CAST(prev_ratio AS DOUBLE)) / nullif(CAST(prev_ratio AS DOUBLE), 0) AS ratio_change,
         (CAST(assessed_value AS DOUBLE) - CAST(prev_assessed AS DOUBLE)) / nullif(CAST(prev_assessed AS DOUBLE), 0) AS assessed_change,
         (CAST(sale_amount AS DOUBLE) - CAST(prev_sale AS DOUBLE)) / nullif(CAST(prev_sale AS DOUBLE), 0) AS sale_change
  FROM sales_dim WHERE prev_date IS NOT NULL
)
SELECT serial_number, count(*) AS n_changes, median(CAST(days AS DOUBLE)) AS median_days_owned,
       avg(ratio_change) AS avg_ratio_change, avg(assessed_change) AS avg_assessed_change, avg(sale_change) AS avg_sale_change
FROM changes GROUP BY serial_number
