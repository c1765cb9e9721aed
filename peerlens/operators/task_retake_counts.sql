WITH a AS (
  SELECT c.peer, c.task, c.id,
    ROW_NUMBER() OVER (PARTITION BY c.peer, c.task ORDER BY c.check_date, c.id) AS attempt,
    EXISTS (SELECT 1 FROM xp WHERE xp.check_id = c.id) AS awarded
  FROM checks c
),
f AS (SELECT peer, task, MIN(attempt) AS needed FROM a WHERE awarded GROUP BY peer, task)
SELECT task, COUNT(*) AS peers_completed, COUNT(CASE WHEN needed > 1 THEN 1 END) AS peers_with_retakes,
  CAST(ROUND(CAST(SUM(needed) AS DECIMAL(20,6)) / COUNT(*), 3) AS DECIMAL(9,3)) AS mean_attempts
FROM f GROUP BY task
