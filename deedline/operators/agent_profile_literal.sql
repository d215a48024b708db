-- uses: agent_towns
SELECT b.serial_number, CAST(1 AS BIGINT) AS num_properties, t.principal_town, t.secondary_town
FROM agent_property_dim b LEFT JOIN agent_years t ON t.serial_number = b.serial_number
UNION ALL
SELECT NULL, count(*), NULL, NULL
FROM agent_dim a WHERE a.serial_number NOT IN (SELECT serial_number FROM agent_property_dim)
HAVING count(*) > 0
