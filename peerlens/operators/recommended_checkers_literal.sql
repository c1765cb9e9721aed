WITH s AS (
  SELECT f.peer1 AS p, r.recommended_peer AS c, COUNT(*) AS n
  FROM peers pe JOIN friends f ON f.peer1 = pe.nickname JOIN recommendations r ON r.peer = f.peer2
  WHERE r.recommended_peer IS NOT NULL AND r.recommended_peer <> f.peer1
  GROUP BY f.peer1, r.recommended_peer
)
SELECT p AS peer, c AS recommended_peer FROM s WHERE n = (SELECT MAX(n) FROM s s2 WHERE s2.p = s.p)
