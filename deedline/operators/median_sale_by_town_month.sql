-- uses: clean_rows
SELECT town, CAST(date_trunc('month', date_recorded) AS DATE) AS month, count(*) AS n_sales,
       quantile_cont(CAST(sale_amount AS DOUBLE), 0.5) AS median_sale
FROM clean GROUP BY town, date_trunc('month', date_recorded)
