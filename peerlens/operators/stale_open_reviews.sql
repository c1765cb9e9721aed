WITH rv AS (
  SELECT check_id, checking_peer FROM p2p GROUP BY check_id, checking_peer
  HAVING COUNT(CASE WHEN state IS NULL OR state = 'Start' THEN 1 END) > 0
     AND COUNT(CASE WHEN state IN ('Success', 'Failure') THEN 1 END) = 0
),
a AS (
  SELECT rv.checking_peer, CAST(DATE '2024-09-01' - c.check_date AS INTEGER) AS d
  FROM rv JOIN checks c ON c.id = rv.check_id
)
SELECT checking_peer, COUNT(*) AS stale_reviews, CAST(MAX(d) AS INTEGER) AS oldest_days
FROM a WHERE d > 30 GROUP BY checking_peer
