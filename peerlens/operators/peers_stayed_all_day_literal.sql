WITH t AS (SELECT DISTINCT id, peer, state FROM time_tracking WHERE visit_date = DATE '2024-03-12')
SELECT peer FROM t GROUP BY peer HAVING SUM(state) = 1 ORDER BY peer
