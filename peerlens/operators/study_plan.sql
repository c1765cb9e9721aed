WITH RECURSIVE walk(task, depth, chain) AS (
  SELECT title, 0, CAST([title] AS VARCHAR[]) FROM tasks WHERE parent_task IS NULL OR parent_task = 'None'
  UNION ALL
  SELECT t.title, w.depth + 1, list_append(w.chain, t.title) FROM tasks t JOIN walk w ON t.parent_task = w.task
),
needed AS (
  SELECT task, depth FROM walk
  WHERE task IN (SELECT unnest(chain) FROM walk WHERE regexp_extract(task, '^([^0-9]*)', 1) = 'SQL')
),
open_tasks AS (
  SELECT p.nickname AS peer, n.task, n.depth FROM peers p CROSS JOIN needed n
  WHERE NOT EXISTS (SELECT 1 FROM checks c JOIN xp x ON x.check_id = c.id WHERE c.peer = p.nickname AND c.task = n.task)
)
SELECT peer, CAST(row_number() OVER (PARTITION BY peer ORDER BY depth, task) AS INTEGER) AS step, task FROM open_tasks
