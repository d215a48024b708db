-- uses: core_tables
, taken AS (
  SELECT serial_number, CAST(year(date_recorded) AS INTEGER) AS year, (SELECT any_value(p.town) FROM property_dim p WHERE p.property_id = b.property_id) AS town
  FROM agent_property_dim b
),
towns AS (SELECT serial_number, year, histogram(town) AS counts, count(*) AS num_properties FROM taken GROUP BY serial_number, year),
sorted AS (SELECT *, list_reverse_sort(map_values(counts)) AS sizes FROM towns),
agent_years AS (
  SELECT serial_number, year, num_properties, counts, sizes,
         CASE WHEN len(sizes) = 1 OR sizes[1] > sizes[2]
              THEN list_filter(map_entries(counts), lambda e: e.value = sizes[1])[1].key ELSE 'NOT DEFINED YET' END AS principal_town,
         CASE WHEN len(sizes) > 1 AND sizes[1] > sizes[2] AND (len(sizes) = 2 OR sizes[2] > sizes[3])
              THEN list_filter(map_entries(counts), lambda e: e.value = sizes[2])[1].key ELSE 'NOT DEFINED YET' END AS secondary_town
  FROM sorted
)
