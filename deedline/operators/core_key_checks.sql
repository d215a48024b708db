-- uses: core_tables
, pk AS (
  SELECT 'property_dim' AS table_name, coalesce(CAST(property_id AS VARCHAR), '') AS key_text, count(*) AS n_rows
  FROM property_dim GROUP BY property_id HAVING count(*) > 1 OR property_id IS NULL
  UNION ALL
  SELECT 'agent_dim', coalesce(CAST(serial_number AS VARCHAR), ''), count(*)
  FROM agent_dim GROUP BY serial_number HAVING count(*) > 1 OR serial_number IS NULL
  UNION ALL
  SELECT 'agent_property_dim', coalesce(CAST(serial_number AS VARCHAR), '') || '|' || coalesce(CAST(property_id AS VARCHAR), ''), count(*)
  FROM agent_property_dim GROUP BY serial_number, property_id
  HAVING count(*) > 1 OR serial_number IS NULL OR property_id IS NULL
  UNION ALL
  SELECT 'sales_dim', coalesce(CAST(property_id AS VARCHAR), '') || '|' || coalesce(CAST(initial_date AS VARCHAR), '') || '|'
         || coalesce(CAST(end_date AS VARCHAR), '') || '|' || coalesce(CAST(serial_number AS VARCHAR), ''), count(*)
  FROM sales_dim GROUP BY property_id, initial_date, end_date, serial_number
  HAVING count(*) > 1 OR property_id IS NULL OR initial_date IS NULL OR end_date IS NULL OR serial_number IS NULL
),
fk AS (
  SELECT 'fact_table' AS child_table, 'serial_number' AS child_column, serial_number AS value, count(*) AS n_rows
  FROM fact_table WHERE serial_number IS NOT NULL AND serial_number NOT IN (SELECT serial_number FROM agent_dim)
  GROUP BY serial_number
  UNION ALL
  SELECT 'agent_property_dim', 'serial_number', serial_number, count(*)
  FROM agent_property_dim WHERE serial_number IS NOT NULL AND serial_number NOT IN (SELECT serial_number FROM agent_dim)
  GROUP BY serial_number
  UNION ALL
  SELECT 'agent_property_dim', 'property_id', property_id, count(*)
  FROM agent_property_dim WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM property_dim)
  GROUP BY property_id
  UNION ALL
  SELECT 'sales_dim', 'property_id', property_id, count(*)
  FROM sales_dim WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM property_dim)
  GROUP BY property_id
)
