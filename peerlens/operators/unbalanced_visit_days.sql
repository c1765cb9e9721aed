SELECT peer, visit_date,
  COUNT(CASE WHEN state = 1 THEN 1 END) AS entries,
  COUNT(CASE WHEN state = 2 THEN 1 END) AS exits
FROM (SELECT DISTINCT id, peer, visit_date, state FROM time_tracking) t
GROUP BY peer, visit_date
HAVING COUNT(CASE WHEN state = 1 THEN 1 END) <> COUNT(CASE WHEN state = 2 THEN 1 END)
