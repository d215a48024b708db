-- uses: clean_rows
, bounds AS (
  SELECT town, quantile_cont(CAST(sale_amount AS DOUBLE), 0.25) AS p25,
         quantile_cont(CAST(sale_amount AS DOUBLE), 0.5) AS p50,
         quantile_cont(CAST(sale_amount AS DOUBLE), 0.75) AS p75
  FROM clean WHERE sale_amount > 0 GROUP BY town
)
SELECT c.ingest_seq, c.town, c.sale_amount,
       CAST(CASE WHEN CAST(c.sale_amount AS DOUBLE) <= b.p25 THEN 1
                 WHEN CAST(c.sale_amount AS DOUBLE) <= b.p50 THEN 2
                 WHEN CAST(c.sale_amount AS DOUBLE) <= b.p75 THEN 3 ELSE 4 END AS INTEGER) AS segment
FROM clean c JOIN bounds b ON b.town = c.town
WHERE c.sale_amount > 0
