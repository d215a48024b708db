-- uses: core_tables
SELECT property_id, property_type, residential_type, non_use_code, assessor_remarks, opm_remarks
FROM property_dim
