WITH RECURSIVE walk(task, chain) AS (
  SELECT title, CAST([] AS VARCHAR[]) FROM tasks WHERE parent_task IS NULL OR parent_task = 'None'
  UNION ALL
  SELECT t.title, list_append(w.chain, w.task) FROM tasks t JOIN walk w ON t.parent_task = w.task
)
SELECT task, chain FROM walk
