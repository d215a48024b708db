-- uses: clean_rows
, keyed AS (
  SELECT * FROM scanned WHERE date_recorded IS NOT NULL AND town IS NOT NULL AND address IS NOT NULL
)
SELECT ingest_seq, 'serial_number' AS field, serial_number AS value FROM keyed
  WHERE serial_number IS NULL OR try_cast(trim(serial_number) AS BIGINT) IS NULL
UNION ALL
SELECT ingest_seq, 'list_year', list_year FROM keyed
  WHERE list_year IS NOT NULL AND try_cast(trim(list_year) AS INTEGER) IS NULL
UNION ALL
SELECT ingest_seq, 'date_recorded', date_recorded FROM keyed
  WHERE try_cast(substr(date_recorded, 1, 10) AS DATE) IS NULL
UNION ALL
SELECT ingest_seq, 'assessed_value', assessed_value FROM keyed
  WHERE assessed_value IS NOT NULL AND try_cast(trim(replace(assessed_value, ',', '')) AS DECIMAL(18,2)) IS NULL
UNION ALL
SELECT ingest_seq, 'sale_amount', sale_amount FROM keyed
  WHERE sale_amount IS NOT NULL AND try_cast(trim(replace(sale_amount, ',', '')) AS DECIMAL(18,2)) IS NULL
UNION ALL
SELECT ingest_seq, 'sales_ratio', sales_ratio FROM keyed
  WHERE sales_ratio IS NOT NULL AND try_cast(trim(replace(sales_ratio, ',', '')) AS DECIMAL(20,10)) IS NULL
