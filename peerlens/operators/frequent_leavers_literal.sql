SELECT peer FROM (
  SELECT DISTINCT id, peer FROM time_tracking WHERE state = 2 AND visit_date > DATE '2024-08-31' - 30
) t
GROUP BY peer HAVING COUNT(*) > 5
