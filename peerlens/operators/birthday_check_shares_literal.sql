WITH b AS (
  SELECT c.id, EXISTS (SELECT 1 FROM xp WHERE xp.check_id = c.id) AS awarded
  FROM checks c JOIN peers p ON p.nickname = c.peer
  WHERE month(c.check_date) = month(p.birthday) AND day(c.check_date) = day(p.birthday)
),
g AS (
  SELECT (SELECT COUNT(*) FROM peers) AS n,
    (SELECT COUNT(*) FROM b WHERE awarded) AS ok,
    (SELECT COUNT(*) FROM b WHERE NOT awarded) AS bad
)
SELECT CAST((sign(ok) * ((200000 * abs(ok) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(10,3)) AS successful, CAST((sign(bad) * ((200000 * abs(bad) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(10,3)) AS unsuccessful FROM g
