-- uses: core_key_checks, task_polls_flat
SELECT table_name, key_text, n_rows FROM pk
UNION ALL
SELECT 'tasks_logger', coalesce(task_uuid, ''), count(*)
FROM tasks_logger GROUP BY task_uuid HAVING count(*) > 1 OR task_uuid IS NULL
