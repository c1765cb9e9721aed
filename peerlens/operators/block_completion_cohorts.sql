WITH bt AS (SELECT title, regexp_extract(title, '^([^0-9]*)', 1) AS block FROM tasks),
sizes AS (SELECT block, COUNT(*) AS n FROM bt GROUP BY block),
starts AS (
  SELECT bt.block, c.peer, MIN(c.check_date) AS started
  FROM checks c JOIN bt ON bt.title = c.task GROUP BY bt.block, c.peer
),
done AS (
  SELECT bt.block, c.peer, c.task, MAX(c.check_date) AS day
  FROM checks c JOIN bt ON bt.title = c.task
  WHERE c.id IN (SELECT check_id FROM xp)
  GROUP BY bt.block, c.peer, c.task
),
fin AS (
  SELECT d.block, d.peer, MAX(d.day) AS finished FROM done d
  GROUP BY d.block, d.peer
  HAVING COUNT(*) = (SELECT n FROM sizes s WHERE s.block = d.block)
),
cohort AS (
  SELECT s.block, CAST(date_trunc('month', s.started) AS DATE) AS cohort_month, f.finished - s.started AS days
  FROM starts s LEFT JOIN fin f ON f.block = s.block AND f.peer = s.peer
),
g AS (
  SELECT block, cohort_month, COUNT(*) AS peers,
    COUNT(CASE WHEN days <= 30 THEN 1 END) AS d30,
    COUNT(CASE WHEN days <= 60 THEN 1 END) AS d60,
    COUNT(CASE WHEN days <= 90 THEN 1 END) AS d90
  FROM cohort GROUP BY block, cohort_month
)
SELECT block, cohort_month, peers,
  CAST(((200000 * d30 + peers) // (2 * peers)) / 1000.0 AS DECIMAL(9,3)) AS within_30_days,
  CAST(((200000 * d60 + peers) // (2 * peers)) / 1000.0 AS DECIMAL(9,3)) AS within_60_days,
  CAST(((200000 * d90 + peers) // (2 * peers)) / 1000.0 AS DECIMAL(9,3)) AS within_90_days
FROM g
