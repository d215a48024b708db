-- uses: clean_rows
SELECT town, CAST(date_trunc('month', date_recorded) AS DATE) AS month, count(sales_ratio) AS n_ratios,
       CAST(avg(sales_ratio) AS DOUBLE) AS avg_ratio
FROM clean GROUP BY town, date_trunc('month', date_recorded)
