WITH c AS (SELECT check_date AS d, task, COUNT(*) AS n FROM checks GROUP BY check_date, task)
SELECT d AS day, task FROM c
WHERE n = (SELECT MAX(n) FROM c c2 WHERE c2.d = c.d)
ORDER BY day, task
