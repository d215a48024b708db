-- uses: clean_rows
SELECT property_id, count(*) AS n_pairs
FROM (SELECT DISTINCT property_id, town, address FROM clean)
GROUP BY property_id HAVING count(*) > 1
