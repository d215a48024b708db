-- uses: clean_rows
SELECT town, address,
       CAST(CASE
         WHEN ('0x' || substr(md5(town || address), 1, 16))::UBIGINT::HUGEINT >= 9223372036854775808
         THEN ('0x' || substr(md5(town || address), 1, 16))::UBIGINT::HUGEINT - 18446744073709551616
         ELSE ('0x' || substr(md5(town || address), 1, 16))::UBIGINT::HUGEINT
       END AS BIGINT) AS property_id
FROM (SELECT DISTINCT town, address FROM scanned WHERE town IS NOT NULL AND address IS NOT NULL)
