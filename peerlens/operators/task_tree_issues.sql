WITH RECURSIVE walk(task) AS (
  SELECT title FROM tasks WHERE parent_task IS NULL OR parent_task = 'None'
  UNION ALL
  SELECT t.title FROM tasks t JOIN walk w ON t.parent_task = w.task
),
roots AS (SELECT title FROM tasks WHERE parent_task IS NULL OR parent_task = 'None'),
missing AS (
  SELECT title FROM tasks
  WHERE parent_task IS NOT NULL AND parent_task <> 'None' AND parent_task NOT IN (SELECT title FROM tasks)
)
SELECT title AS task, 'root' AS issue FROM roots WHERE (SELECT COUNT(*) FROM roots) <> 1
UNION ALL
SELECT title, 'missing_parent' FROM missing
UNION ALL
SELECT title, 'unreachable' FROM tasks
WHERE title NOT IN (SELECT title FROM roots) AND title NOT IN (SELECT title FROM missing)
  AND title NOT IN (SELECT task FROM walk)
