WITH f AS (
  SELECT checking_peer AS a, checked_peer AS b, points_amount AS amt FROM transferred_points
),
pairs AS (SELECT DISTINCT a, b FROM f),
kept AS (
  SELECT p.a, p.b FROM pairs p
  WHERE p.a <= p.b OR NOT EXISTS (SELECT 1 FROM pairs q WHERE q.a = p.b AND q.b = p.a)
)
SELECT k.a AS peer1, k.b AS peer2,
  CAST(CASE
    WHEN EXISTS (SELECT 1 FROM f r WHERE r.a = k.b AND r.b = k.a) THEN
      (SELECT SUM(x.amt - COALESCE(y.amt, 0)) FROM f x JOIN f y ON y.a = k.b AND y.b = k.a
       WHERE x.a = k.a AND x.b = k.b AND x.amt IS NOT NULL)
    ELSE (SELECT SUM(x.amt) FROM f x WHERE x.a = k.a AND x.b = k.b)
  END AS BIGINT) AS points_amount
FROM kept k
