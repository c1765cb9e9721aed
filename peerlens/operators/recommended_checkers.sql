WITH e AS (
  SELECT peer1 AS p, peer2 AS f FROM friends WHERE peer1 <> peer2
  UNION
  SELECT peer2, peer1 FROM friends WHERE peer1 <> peer2
),
r AS (
  SELECT DISTINCT peer AS f, recommended_peer AS c FROM recommendations
  WHERE recommended_peer IS NOT NULL AND recommended_peer <> peer
),
s AS (SELECT e.p, r.c, COUNT(DISTINCT e.f) AS n FROM e JOIN r ON r.f = e.f WHERE r.c <> e.p GROUP BY e.p, r.c)
SELECT p AS peer, c AS recommended_peer FROM s WHERE n = (SELECT MAX(n) FROM s s2 WHERE s2.p = s.p)
