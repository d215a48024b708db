-- uses: clean_rows, sales_history
, sides AS (
  SELECT serial_number, year(initial_date) AS year, 1 AS v, CAST(is_change_agency AS INTEGER) AS w, 0 AS l FROM sales_dim
  UNION ALL
  SELECT prev_serial, year(initial_date), 0, 0, 1 FROM sales_dim WHERE is_change_agency
)
SELECT serial_number, CAST(year AS INTEGER) AS year, CAST(sum(v) AS BIGINT) AS n_versions,
       CAST(sum(w) AS BIGINT) AS n_won, CAST(sum(l) AS BIGINT) AS n_lost
FROM sides GROUP BY ALL
