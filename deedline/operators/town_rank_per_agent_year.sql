-- uses: agent_towns
SELECT serial_number, year, e.key AS town, CAST(e.value AS BIGINT) AS count_town, list_position(sizes, e.value) AS rnk
FROM (SELECT *, unnest(map_entries(counts)) AS e FROM agent_years)
