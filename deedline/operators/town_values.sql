-- uses: clean_rows
, yearly AS (
  SELECT town, CAST(year(date_recorded) AS INTEGER) AS year, count(*) AS n_sales,
         CAST(avg(sale_amount) AS DOUBLE) AS avg_sale, CAST(avg(assessed_value) AS DOUBLE) AS avg_assessed
  FROM clean WHERE sale_amount > 0 GROUP BY town, year(date_recorded)
),
monthly AS (
  SELECT town, CAST(date_trunc('month', date_recorded) AS DATE) AS month, count(*) AS n_sales,
         CAST(avg(sale_amount) AS DOUBLE) AS avg_sale, CAST(avg(assessed_value) AS DOUBLE) AS avg_assessed
  FROM clean WHERE sale_amount > 0 GROUP BY town, date_trunc('month', date_recorded)
),
yearly_change AS (
  SELECT c.*, c.avg_sale / p.avg_sale - 1 AS yoy_change
  FROM yearly c LEFT JOIN yearly p ON p.town = c.town AND p.year = c.year - 1
),
monthly_change AS (
  SELECT c.*, c.avg_sale / p.avg_sale - 1 AS mom_change
  FROM monthly c LEFT JOIN monthly p ON p.town = c.town AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
)
