-- uses: clean_rows
, per_town AS (
  SELECT serial_number, town, count(DISTINCT property_id) AS n_properties FROM clean GROUP BY serial_number, town
),
per_agent AS (
  SELECT serial_number, count(DISTINCT property_id) AS agent_properties FROM clean GROUP BY serial_number
)
SELECT t.serial_number, t.town, t.n_properties, t.n_properties / a.agent_properties AS share
FROM per_town t JOIN per_agent a ON a.serial_number = t.serial_number
