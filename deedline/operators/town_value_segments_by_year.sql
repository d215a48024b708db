-- uses: clean_rows
SELECT town, CAST(year(date_recorded) AS INTEGER) AS year, count(*) AS n_sales,
       quantile_cont(CAST(sale_amount AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(sale_amount AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(sale_amount AS DOUBLE), 0.75) AS p75
FROM clean WHERE sale_amount > 0 GROUP BY ALL
