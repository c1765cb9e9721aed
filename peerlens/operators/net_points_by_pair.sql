WITH s AS (
  SELECT checking_peer AS a, checked_peer AS b, SUM(COALESCE(points_amount, 0)) AS v
  FROM transferred_points GROUP BY checking_peer, checked_peer
)
SELECT s.a AS peer1, s.b AS peer2,
       CAST(CASE WHEN s.a = s.b THEN 0 ELSE s.v - COALESCE(r.v, 0) END AS BIGINT) AS points_amount
FROM s LEFT JOIN s r ON r.a = s.b AND r.b = s.a
WHERE r.a IS NULL OR s.a <= s.b
