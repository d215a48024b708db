-- uses: task_polls_flat
SELECT l.task_uuid, CAST(a.logical_date AS DATE) AS logical_date, l.name AS task_name, a.task_id, l.state,
       round(l.runtime, 2) AS runtime
FROM last_seen l LEFT JOIN task_args a ON a.args = l.args
WHERE l.state = 'SUCCESS' AND l.runtime IS NOT NULL AND l.runtime <> 0
