WITH outcome AS (
  SELECT c.id AS check_id, c.peer, c.task, c.check_date,
    (SELECT MIN(p.time_s) FROM p2p p WHERE p.check_id = c.id AND (p.state IS NULL OR p.state = 'Start')) AS start_s,
    CASE
      WHEN EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Failure')
        OR EXISTS (SELECT 1 FROM autotests a WHERE a.check_id = c.id AND a.state = 'Failure') THEN 'Failure'
      WHEN EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
        AND (NOT EXISTS (SELECT 1 FROM autotests a WHERE a.check_id = c.id)
             OR EXISTS (SELECT 1 FROM autotests a WHERE a.check_id = c.id AND a.state = 'Success')) THEN 'Success'
      ELSE 'Pending'
    END AS outcome
  FROM checks c
),
b AS (
  SELECT o.peer, o.outcome FROM outcome o JOIN peers p ON p.nickname = o.peer
  WHERE month(o.check_date) = month(p.birthday) AND day(o.check_date) = day(p.birthday)
),
g AS (
  SELECT (SELECT COUNT(*) FROM peers) AS n,
    (SELECT COUNT(DISTINCT peer) FROM b WHERE outcome = 'Success') AS ok,
    (SELECT COUNT(DISTINCT peer) FROM b WHERE outcome = 'Failure') AS bad
)
SELECT CAST((sign(ok) * ((200000 * abs(ok) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(9,3)) AS successful, CAST((sign(bad) * ((200000 * abs(bad) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(9,3)) AS unsuccessful FROM g
