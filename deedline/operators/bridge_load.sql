-- uses: core_tables
SELECT serial_number, property_id, date_recorded FROM agent_property_dim
