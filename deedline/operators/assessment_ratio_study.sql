-- uses: clean_rows
, market AS (
  SELECT town, list_year, assessed_value, sale_amount, CAST(assessed_value AS DOUBLE) / CAST(sale_amount AS DOUBLE) AS ratio
  FROM clean WHERE is_last_update AND sale_amount > 0 AND non_use_code IS NULL AND assessed_value > 0 AND list_year IS NOT NULL
),
middle AS (SELECT *, median(ratio) OVER (PARTITION BY town, list_year) AS mid FROM market)
SELECT town, list_year, count(*) AS n_sales, max(mid) AS median_ratio,
       CAST(sum(assessed_value) AS DOUBLE) / CAST(sum(sale_amount) AS DOUBLE) AS weighted_ratio,
       100 * avg(abs(ratio - mid)) / max(mid) AS dispersion,
       avg(ratio) / (CAST(sum(assessed_value) AS DOUBLE) / CAST(sum(sale_amount) AS DOUBLE)) AS price_differential
FROM middle GROUP BY town, list_year
