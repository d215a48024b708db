-- uses: task_polls_flat
SELECT task_id, state, count(*) AS n_tasks FROM tasks_logger GROUP BY task_id, state
