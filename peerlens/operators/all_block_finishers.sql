WITH bt AS (SELECT title, regexp_extract(title, '^([^0-9]*)', 1) AS block FROM tasks),
sizes AS (SELECT block, COUNT(*) AS n FROM bt GROUP BY block),
done AS (
  SELECT bt.block, c.peer, c.task, c.check_date FROM checks c JOIN bt ON bt.title = c.task
  WHERE c.id IN (SELECT check_id FROM xp)
)
SELECT d.block, d.peer, MAX(d.check_date) AS day FROM done d
GROUP BY d.block, d.peer
HAVING COUNT(DISTINCT d.task) = (SELECT n FROM sizes s WHERE s.block = d.block)
