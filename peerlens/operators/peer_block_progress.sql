WITH bt AS (SELECT title, regexp_extract(title, '^([^0-9]*)', 1) AS block FROM tasks),
sizes AS (SELECT block, COUNT(*) AS n FROM bt GROUP BY block),
attempts AS (SELECT DISTINCT c.peer, bt.block FROM checks c JOIN bt ON bt.title = c.task),
done AS (
  SELECT bt.block, c.peer, COUNT(DISTINCT c.task) AS k FROM checks c JOIN bt ON bt.title = c.task
  WHERE c.id IN (SELECT check_id FROM xp) GROUP BY bt.block, c.peer
),
j AS (
  SELECT a.peer, a.block, COALESCE(d.k, 0) AS completed, s.n AS block_tasks
  FROM attempts a JOIN sizes s ON s.block = a.block LEFT JOIN done d ON d.peer = a.peer AND d.block = a.block
)
SELECT peer, block, CAST(completed AS BIGINT) AS completed, CAST(block_tasks AS BIGINT) AS block_tasks,
  CAST((sign(completed) * ((200000 * abs(completed) + block_tasks) // (2 * block_tasks))) / 1000.0 AS DECIMAL(9,3)) AS share
FROM j
