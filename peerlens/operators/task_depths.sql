WITH RECURSIVE walk(task, depth) AS (
  SELECT title, 0 FROM tasks WHERE parent_task IS NULL OR parent_task = 'None'
  UNION ALL
  SELECT t.title, w.depth + 1 FROM tasks t JOIN walk w ON t.parent_task = w.task
)
SELECT task, CAST(depth AS BIGINT) AS preceding_tasks FROM walk
