-- Task monitor polls flattened to one row per poll and task record, with
-- the task id and run date parsed from each record's printed arguments.
WITH polls_once AS (
  SELECT poll_id, any_value(polled_at) AS polled_at, any_value(body) AS body
  FROM task_polls WHERE http_status = 200 GROUP BY poll_id
),
valid AS (
  SELECT * FROM polls_once WHERE json_valid(body) AND try(json_type(body)) = 'OBJECT'
),
flat AS (
  SELECT poll_id, CAST(polled_at AS TIMESTAMP) AS polled_at, e.key AS task_uuid, e.value.name AS name,
         e.value.state AS state, e.value.runtime AS runtime, e.value.args AS args
  FROM (
    SELECT poll_id, polled_at,
           unnest(map_entries(try(json_transform(body,
             '"MAP(VARCHAR, STRUCT(name VARCHAR, state VARCHAR, runtime DOUBLE, args VARCHAR))"')))) AS e
    FROM valid
  )
),
args_text AS (
  SELECT DISTINCT args, trim(args, '(),''') AS txt FROM flat WHERE args IS NOT NULL
),
args_fields AS (
  SELECT args,
         coalesce(json_valid(txt) AND try(json_type(txt)) = 'OBJECT'
                  AND list_contains(try(json_keys(txt)), 'ti')
                  AND try(json_type(txt, '$.ti')) = 'OBJECT'
                  AND list_contains(try(json_keys(txt, '$.ti')), 'task_id')
                  AND list_contains(try(json_keys(txt, '$.ti')), 'run_id'), false) AS has_keys,
         try(json_extract_string(txt, '$.ti.task_id')) AS task_id,
         try(json_extract_string(txt, '$.ti.run_id')) AS run_id
  FROM args_text
),
args_parsed AS (
  SELECT args, has_keys, task_id, run_id,
         run_id IS NULL OR run_id = '' AS no_run,
         CAST(try_strptime(split_part(split_part(run_id, '__', 2), 'T', 1), '%Y-%m-%d') AS TIMESTAMP) AS run_day
  FROM args_fields
),
task_args AS (
  SELECT args,
         CASE WHEN has_keys AND (no_run OR run_day IS NOT NULL) THEN task_id END AS task_id,
         CASE WHEN has_keys AND NOT no_run THEN run_day END AS logical_date
  FROM args_parsed
),
first_seen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY task_uuid ORDER BY polled_at, poll_id) AS rn FROM flat
  ) WHERE rn = 1
),
last_seen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY task_uuid ORDER BY polled_at DESC, poll_id DESC) AS rn FROM flat
  ) WHERE rn = 1
),
tasks_logger AS (
  SELECT f.task_uuid, f.name AS task_name, a.task_id, f.state, f.runtime, a.logical_date
  FROM first_seen f LEFT JOIN task_args a ON a.args = f.args
)
