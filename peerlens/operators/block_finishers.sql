WITH bt AS (SELECT title FROM tasks WHERE regexp_extract(title, '^([^0-9]*)', 1) = 'C'),
done AS (
  SELECT c.peer, c.task, c.check_date FROM checks c
  WHERE c.id IN (SELECT check_id FROM xp) AND c.task IN (SELECT title FROM bt)
)
SELECT peer, MAX(check_date) AS day FROM done
GROUP BY peer
HAVING COUNT(DISTINCT task) = (SELECT COUNT(*) FROM bt)
ORDER BY day, peer
