WITH t AS (SELECT DISTINCT id, peer, state FROM time_tracking WHERE visit_date = DATE '2024-03-12')
SELECT peer FROM t
GROUP BY peer
HAVING SUM(CASE WHEN state = 1 THEN 1 ELSE 0 END) = 1 AND SUM(CASE WHEN state = 2 THEN 1 ELSE 0 END) <= 1
ORDER BY peer
