-- uses: core_tables
SELECT serial_number FROM agent_dim
