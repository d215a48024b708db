-- uses: clean_rows, sales_history
, property_dim AS (
  SELECT property_id, town, address, property_type, non_use_code, assessor_remarks, opm_remarks, location,
         residential_type
  FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY date_recorded, ingest_seq DESC) AS rn
    FROM clean WHERE is_last_update
  ) WHERE rn = 1
),
agent_dim AS (SELECT DISTINCT serial_number FROM clean),
fact_table AS (
  SELECT date_recorded, serial_number, property_id,
         CAST(quantile_cont(CAST(sale_amount AS DOUBLE), 0.5) AS DECIMAL(19,3)) AS median_sales,
         CAST(avg(sales_ratio) AS DECIMAL(24,14)) AS avg_sales_ratio
  FROM clean
  GROUP BY date_recorded, serial_number, property_id
),
agent_property_dim AS (
  SELECT serial_number, property_id, min(date_recorded) AS date_recorded
  FROM clean GROUP BY serial_number, property_id
)
