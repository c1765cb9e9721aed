WITH done AS (
  SELECT peer, task, MIN(check_date) AS day FROM checks
  WHERE id IN (SELECT check_id FROM xp) GROUP BY peer, task
),
t AS (SELECT title AS task, CASE WHEN parent_task <> 'None' THEN parent_task END AS parent FROM tasks),
unlocked AS (
  SELECT t.task, p.nickname AS peer, d.day AS parent_day
  FROM t CROSS JOIN peers p LEFT JOIN done d ON d.peer = p.nickname AND d.task = t.parent
  WHERE t.parent IS NULL OR (d.day IS NOT NULL AND t.parent IN (SELECT title FROM tasks))
)
SELECT t.task, COUNT(u.peer) AS unlocked,
  COUNT(CASE WHEN (u.peer, t.task) IN (SELECT (peer, task) FROM checks) THEN 1 END) AS started,
  COUNT(d.day) AS completed,
  CAST(median(d.day - u.parent_day) AS DOUBLE) AS median_days
FROM t LEFT JOIN unlocked u ON u.task = t.task LEFT JOIN done d ON d.peer = u.peer AND d.task = t.task
GROUP BY t.task
