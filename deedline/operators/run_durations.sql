-- uses: task_polls_flat
SELECT logical_date, count(*) AS n_tasks, count(*) FILTER (WHERE state = 'SUCCESS') AS n_success,
       count(*) FILTER (WHERE state = 'FAILURE') AS n_failure, coalesce(sum(runtime), 0.0) AS total_runtime
FROM tasks_logger WHERE logical_date IS NOT NULL GROUP BY logical_date
