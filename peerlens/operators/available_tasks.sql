WITH done AS (
  SELECT DISTINCT c.peer, c.task FROM checks c
  WHERE c.id IN (SELECT check_id FROM xp)
    AND c.peer IN (SELECT nickname FROM peers) AND c.task IN (SELECT title FROM tasks)
),
open_tasks AS (
  SELECT p.nickname AS peer, t.title AS task
  FROM peers p, tasks t WHERE t.parent_task IS NULL OR t.parent_task = 'None'
  UNION
  SELECT d.peer, t.title FROM done d JOIN tasks t ON t.parent_task = d.task
)
SELECT peer, task FROM open_tasks
EXCEPT
SELECT peer, task FROM done
