WITH r AS (
  SELECT DISTINCT p.id, p.checking_peer, c.peer, CAST(date_trunc('month', c.check_date) AS DATE) AS month
  FROM p2p p JOIN checks c ON c.id = p.check_id WHERE p.state IS NULL OR p.state = 'Start'
),
m AS (
  SELECT peer, month, SUM(earned) AS earned, SUM(paid) AS paid
  FROM (SELECT checking_peer AS peer, month, 1 AS earned, 0 AS paid FROM r UNION ALL SELECT peer, month, 0, 1 FROM r)
  GROUP BY peer, month
)
SELECT peer, month, CAST(earned AS BIGINT) AS earned, CAST(paid AS BIGINT) AS paid,
  CAST((SELECT SUM(e.earned - e.paid) FROM m e WHERE e.peer = m.peer AND e.month <= m.month) AS BIGINT) AS balance
FROM m
