-- uses: core_tables
SELECT property_id, town, address, property_type, non_use_code, assessor_remarks, opm_remarks, location
FROM property_dim
