WITH rv AS (
  SELECT check_id, checking_peer FROM p2p GROUP BY check_id, checking_peer
  HAVING COUNT(CASE WHEN state IS NULL OR state = 'Start' THEN 1 END) > 0
     AND COUNT(CASE WHEN state IN ('Success', 'Failure') THEN 1 END) = 0
)
SELECT rv.checking_peer, c.peer AS checked_peer, c.task, COUNT(*) AS open_reviews
FROM rv JOIN checks c ON c.id = rv.check_id
GROUP BY rv.checking_peer, c.peer, c.task
HAVING COUNT(*) > 1
