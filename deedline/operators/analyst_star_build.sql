-- uses: core_tables, agent_towns, town_values
, profits AS (
  SELECT serial_number, year(date_recorded) AS year, sum(sale_amount - assessed_value) AS profit
  FROM clean GROUP BY ALL
),
changes AS (
  SELECT serial_number, property_id, initial_date, CAST(initial_date - prev_date AS INTEGER) AS how_long_owned,
         (CAST(sales_ratio AS DOUBLE) - CAST(prev_ratio AS DOUBLE)) / nullif(CAST(prev_ratio AS DOUBLE), 0) AS ratio_change,
         (CAST(assessed_value AS DOUBLE) - CAST(prev_assessed AS DOUBLE)) / nullif(CAST(prev_assessed AS DOUBLE), 0) AS assessed_change,
         (CAST(sale_amount AS DOUBLE) - CAST(prev_sale AS DOUBLE)) / nullif(CAST(prev_sale AS DOUBLE), 0) AS sale_change
  FROM sales_dim WHERE prev_date IS NOT NULL
),
places AS (
  SELECT property_id, town, property_type, residential_type,
         regexp_extract(location, '^POINT ?\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$', ['x', 'y']) AS at
  FROM property_dim
)
SELECT f.date_recorded, f.serial_number, f.property_id, f.median_sales, f.avg_sales_ratio,
       CAST(a.num_properties AS BIGINT) AS num_properties, a.principal_town, a.secondary_town,
       CAST(p.profit - q.profit AS DECIMAL(38,2)) AS yoy_profit,
       c.how_long_owned, c.ratio_change, c.assessed_change, c.sale_change, g.property_type, g.residential_type, g.town,
       TRY_CAST(g.at.x AS DOUBLE) AS longitude, TRY_CAST(g.at.y AS DOUBLE) AS latitude, y.yoy_change, m.mom_change,
       f.date_recorded = min(f.date_recorded) OVER (PARTITION BY f.property_id) AS is_first_entry
FROM fact_table f
LEFT JOIN places g USING (property_id)
LEFT JOIN agent_years a ON a.serial_number = f.serial_number AND a.year = year(f.date_recorded)
LEFT JOIN profits p ON p.serial_number = f.serial_number AND p.year = year(f.date_recorded)
LEFT JOIN profits q ON q.serial_number = f.serial_number AND q.year = year(f.date_recorded) - 1
LEFT JOIN changes c ON c.serial_number = f.serial_number AND c.property_id = f.property_id AND c.initial_date = f.date_recorded
LEFT JOIN yearly_change y ON y.town = g.town AND y.year = year(f.date_recorded)
LEFT JOIN monthly_change m ON m.town = g.town AND m.month = date_trunc('month', f.date_recorded)
