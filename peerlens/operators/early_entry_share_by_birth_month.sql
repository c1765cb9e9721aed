WITH e AS (SELECT DISTINCT id, peer, time_s FROM time_tracking WHERE state = 1),
j AS (
  SELECT month(p.birthday) AS m, monthname(p.birthday) AS name, e.time_s
  FROM e JOIN peers p ON p.nickname = e.peer
),
g AS (
  SELECT m, name, SUM(CASE WHEN time_s < 43200 THEN 1 ELSE 0 END) AS early, COUNT(*) AS n
  FROM j GROUP BY m, name
)
SELECT name AS month, CAST(((200000 * early + n) // (2 * n)) / 1000.0 AS DECIMAL(9,3)) AS early_entries
FROM g ORDER BY m
