WITH reviews AS (
  SELECT p.checking_peer, c.peer AS checked_peer, COUNT(*) AS n
  FROM (SELECT DISTINCT id, check_id, checking_peer, state FROM p2p) p JOIN checks c ON c.id = p.check_id
  WHERE p.state IS NULL OR p.state = 'Start'
  GROUP BY p.checking_peer, c.peer
),
lg AS (SELECT checking_peer, checked_peer, COALESCE(SUM(points_amount), 0) AS pts FROM transferred_points GROUP BY checking_peer, checked_peer)
SELECT COALESCE(lg.checking_peer, reviews.checking_peer) AS checking_peer,
       COALESCE(lg.checked_peer, reviews.checked_peer) AS checked_peer,
       CAST(COALESCE(lg.pts, 0) + COALESCE(reviews.n, 0) AS BIGINT) AS points_amount
FROM lg FULL OUTER JOIN reviews ON reviews.checking_peer = lg.checking_peer AND reviews.checked_peer = lg.checked_peer
