-- uses: clean_rows, sales_history
SELECT property_id, 'open_count' AS kind, count(*) FILTER (WHERE end_date = DATE '9999-12-31') AS n
FROM sales_dim GROUP BY property_id
HAVING count(*) FILTER (WHERE end_date = DATE '9999-12-31') <> 1
UNION ALL
SELECT property_id, 'interval', count(*) FROM sales_dim WHERE initial_date > end_date GROUP BY property_id
