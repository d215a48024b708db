-- uses: agent_towns
SELECT serial_number, year, num_properties, principal_town, secondary_town FROM agent_years
