WITH t AS (
  SELECT DISTINCT id, peer, visit_date FROM time_tracking
  WHERE state = 2 AND visit_date > DATE '2024-08-31' - 30 AND visit_date <= DATE '2024-08-31'
),
d AS (SELECT peer, visit_date, COUNT(*) AS exits FROM t GROUP BY peer, visit_date)
SELECT peer FROM d GROUP BY peer HAVING SUM(GREATEST(exits - 1, 0)) > 5
