WITH reviews AS (
  SELECT p.checking_peer, c.peer AS checked_peer, COUNT(*) AS n
  FROM (SELECT DISTINCT id, check_id, checking_peer, state FROM p2p) p JOIN checks c ON c.id = p.check_id
  WHERE p.state IS NULL OR p.state = 'Start'
  GROUP BY p.checking_peer, c.peer
)
SELECT checking_peer, checked_peer, n AS points_amount FROM reviews
