-- uses: core_tables
SELECT property_id, town, address,
       CASE WHEN regexp_full_match(location, 'POINT ?\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)')
            THEN CAST(regexp_extract(location, 'POINT ?\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+', 1) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(location, 'POINT ?\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)')
            THEN CAST(regexp_extract(location, '\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$', 1) AS DOUBLE) END AS latitude
FROM property_dim
