-- Clean rows of the delivered sale records, in DuckDB SQL, written as a
-- window-function formulation independent of the Spark operators.
-- CTEs: scanned (null tokens as NULL, empty rows dropped), typed (rows with
-- all keys, typed), clean (first arrivals with the day-winner flag).
WITH normalised AS (
  SELECT
    ingest_seq,
    fetch_day,
    CASE WHEN trim(serial_number, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE serial_number END AS serial_number,
    CASE WHEN trim(list_year, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE list_year END AS list_year,
    CASE WHEN trim(date_recorded, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE date_recorded END AS date_recorded,
    CASE WHEN trim(town, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE town END AS town,
    CASE WHEN trim(address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE address END AS address,
    CASE WHEN trim(assessed_value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE assessed_value END AS assessed_value,
    CASE WHEN trim(sale_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sale_amount END AS sale_amount,
    CASE WHEN trim(sales_ratio, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sales_ratio END AS sales_ratio,
    CASE WHEN trim(property_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE property_type END AS property_type,
    CASE WHEN trim(residential_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE residential_type END AS residential_type,
    CASE WHEN trim(non_use_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE non_use_code END AS non_use_code,
    CASE WHEN trim(assessor_remarks, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE assessor_remarks END AS assessor_remarks,
    CASE WHEN trim(opm_remarks, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opm_remarks END AS opm_remarks,
    CASE WHEN trim(location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE location END AS location
  FROM sale_records
),
scanned AS (
  SELECT * FROM normalised WHERE NOT (serial_number IS NULL AND list_year IS NULL AND date_recorded IS NULL AND town IS NULL AND address IS NULL AND assessed_value IS NULL AND sale_amount IS NULL AND sales_ratio IS NULL AND property_type IS NULL AND residential_type IS NULL AND non_use_code IS NULL AND assessor_remarks IS NULL AND opm_remarks IS NULL AND location IS NULL)
),
typed_raw AS (
  SELECT
    *,
    CAST(substr(date_recorded, 1, 10) AS DATE) AS raw_day
  FROM scanned
  WHERE date_recorded IS NOT NULL AND town IS NOT NULL AND address IS NOT NULL
),
typed AS (
  SELECT
    ingest_seq,
    fetch_day,
    CAST(trim(serial_number, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS BIGINT) AS serial_number,
    CAST(trim(list_year, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) AS list_year,
    CASE WHEN year(raw_day) < 1900 THEN CAST(raw_day + INTERVAL 2000 YEAR AS DATE) ELSE raw_day END AS date_recorded,
    year(raw_day) < 1900 AS year_repaired,
    town,
    address,
    CAST(trim(replace(assessed_value, ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(18,2)) AS assessed_value,
    CAST(trim(replace(sale_amount, ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(18,2)) AS sale_amount,
    CAST(trim(replace(sales_ratio, ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(20,10)) AS sales_ratio,
    property_type,
    residential_type,
    non_use_code,
    assessor_remarks,
    opm_remarks,
    location,
    CAST(CASE
      WHEN ('0x' || substr(md5(town || address), 1, 16))::UBIGINT::HUGEINT >= 9223372036854775808
      THEN ('0x' || substr(md5(town || address), 1, 16))::UBIGINT::HUGEINT - 18446744073709551616
      ELSE ('0x' || substr(md5(town || address), 1, 16))::UBIGINT::HUGEINT
    END AS BIGINT) AS property_id
  FROM typed_raw
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date_recorded, serial_number, town, address ORDER BY ingest_seq) AS rn
    FROM typed
  ) WHERE rn = 1
),
clean AS (
  SELECT
    *,
    ingest_seq = max(ingest_seq) OVER (PARTITION BY town, address, date_recorded) AS is_last_update,
    ingest_seq = max(ingest_seq) OVER (PARTITION BY town, address, date_recorded) AS is_last_representative
  FROM kept
)
