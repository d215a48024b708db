-- uses: task_polls_flat
SELECT task_id, logical_date, count(*) AS n_runs, sum(runtime) AS total_runtime, avg(runtime) AS avg_runtime,
       max(runtime) AS max_runtime
FROM tasks_logger
WHERE state = 'SUCCESS' AND runtime IS NOT NULL AND runtime <> 0
GROUP BY task_id, logical_date
