WITH rv AS (
  SELECT p.checking_peer, c.peer AS checked_peer, COUNT(DISTINCT p.id) AS n
  FROM p2p p JOIN checks c ON c.id = p.check_id
  WHERE p.state IS NULL OR p.state = 'Start'
  GROUP BY p.checking_peer, c.peer
),
lg AS (
  SELECT checking_peer, checked_peer, COALESCE(SUM(points_amount), 0) AS pts
  FROM transferred_points GROUP BY checking_peer, checked_peer
)
SELECT COALESCE(lg.checking_peer, rv.checking_peer) AS checking_peer,
       COALESCE(lg.checked_peer, rv.checked_peer) AS checked_peer,
       CAST(COALESCE(lg.pts, 0) AS BIGINT) AS ledger_points,
       CAST(COALESCE(rv.n, 0) AS BIGINT) AS review_count
FROM lg FULL OUTER JOIN rv ON rv.checking_peer = lg.checking_peer AND rv.checked_peer = lg.checked_peer
WHERE COALESCE(lg.pts, 0) <> COALESCE(rv.n, 0)
