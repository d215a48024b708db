-- uses: clean_rows
, arrivals AS (
  SELECT fetch_day, count(*) AS n_all,
         count(*) FILTER (WHERE serial_number IS NULL AND list_year IS NULL AND date_recorded IS NULL AND town IS NULL AND address IS NULL AND assessed_value IS NULL AND sale_amount IS NULL AND sales_ratio IS NULL AND property_type IS NULL AND residential_type IS NULL AND non_use_code IS NULL AND assessor_remarks IS NULL AND opm_remarks IS NULL AND location IS NULL) AS empty_rows,
         count(*) FILTER (WHERE NOT (serial_number IS NULL AND list_year IS NULL AND date_recorded IS NULL AND town IS NULL AND address IS NULL AND assessed_value IS NULL AND sale_amount IS NULL AND sales_ratio IS NULL AND property_type IS NULL AND residential_type IS NULL AND non_use_code IS NULL AND assessor_remarks IS NULL AND opm_remarks IS NULL AND location IS NULL)
                            AND (date_recorded IS NULL OR town IS NULL OR address IS NULL)) AS null_key_rows
  FROM normalised GROUP BY fetch_day
),
outcomes AS (
  SELECT t.fetch_day,
         count(*) FILTER (WHERE k.ingest_seq IS NULL) AS duplicate_rows,
         count(*) FILTER (WHERE k.ingest_seq IS NOT NULL) AS clean_rows,
         count(*) FILTER (WHERE k.ingest_seq IS NOT NULL AND t.year_repaired) AS year_repaired,
         count(*) FILTER (WHERE k.ingest_seq IS NOT NULL AND t.date_recorded < t.fetch_day) AS late_rows,
         count(*) FILTER (WHERE k.ingest_seq IS NOT NULL AND (t.assessed_value IS NULL OR t.sale_amount IS NULL
                                                            OR t.sales_ratio IS NULL)) AS not_ready_rows
  FROM typed t LEFT JOIN kept k ON k.ingest_seq = t.ingest_seq
  GROUP BY t.fetch_day
)
SELECT a.fetch_day, a.n_all AS "rows", a.empty_rows, a.null_key_rows,
       coalesce(o.duplicate_rows, 0) AS duplicate_rows, coalesce(o.clean_rows, 0) AS clean_rows,
       coalesce(o.year_repaired, 0) AS year_repaired, coalesce(o.late_rows, 0) AS late_rows,
       coalesce(o.not_ready_rows, 0) AS not_ready_rows
FROM arrivals a LEFT JOIN outcomes o ON o.fetch_day = a.fetch_day
