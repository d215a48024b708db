-- uses: clean_rows
SELECT serial_number, property_id, count(*) AS n_sales,
       CAST(sum(CASE WHEN sale_amount IS NOT NULL AND assessed_value IS NOT NULL
                     THEN sale_amount - assessed_value END) AS DECIMAL(38,2)) AS expected_profit
FROM clean GROUP BY serial_number, property_id
