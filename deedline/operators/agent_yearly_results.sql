-- uses: clean_rows, sales_history
, years AS (
  SELECT serial_number, CAST(year(initial_date) AS INTEGER) AS year, count(*) AS n_sales,
         sum(sale_amount - assessed_value) AS profit,
         coalesce(sum(CASE WHEN sale_amount > 0 AND prev_sale > 0 THEN sale_amount - prev_sale END), 0) AS gained
  FROM sales_dim GROUP BY ALL
)
SELECT y.serial_number, y.year, y.n_sales, CAST(y.profit AS DECIMAL(38,2)) AS expected_profit,
       CAST(y.profit - p.profit AS DECIMAL(38,2)) AS yoy_profit, CAST(y.gained AS DECIMAL(38,2)) AS gained_value,
       CAST((SELECT sum(e.gained) FROM years e WHERE e.serial_number = y.serial_number AND e.year <= y.year) AS DECIMAL(38,2)) AS gained_to_date
FROM years y LEFT JOIN years p ON p.serial_number = y.serial_number AND p.year = y.year - 1
