-- uses: clean_rows, sales_history
SELECT serial_number, property_id, initial_date, CAST(initial_date - prev_date AS INTEGER) AS how_long_owned,
       CASE WHEN CAST(prev_ratio AS DOUBLE) <> 0
            THEN (CAST(sales_ratio AS DOUBLE) - CAST(prev_ratio AS DOUBLE)) / CAST(prev_ratio AS DOUBLE) END AS ratio_change,
       CASE WHEN CAST(prev_assessed AS DOUBLE) <> 0
            THEN (CAST(assessed_value AS DOUBLE) - CAST(prev_assessed AS DOUBLE)) / CAST(prev_assessed AS DOUBLE) END AS assessed_change,
       CASE WHEN CAST(prev_sale AS DOUBLE) <> 0
            THEN (CAST(sale_amount AS DOUBLE) - CAST(prev_sale AS DOUBLE)) / CAST(prev_sale AS DOUBLE) END AS sale_change
FROM sales_dim WHERE prev_date IS NOT NULL
