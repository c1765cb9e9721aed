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
f AS (
  SELECT o.check_id, o.check_date AS d, o.start_s,
    COALESCE(o.outcome = 'Success' AND 5 * mx.m >= 4 * t.max_xp, FALSE) AS good
  FROM outcome o
  LEFT JOIN (SELECT check_id, MAX(xp_amount) AS m FROM xp GROUP BY check_id) mx ON mx.check_id = o.check_id
  LEFT JOIN tasks t ON t.title = o.task
  WHERE o.outcome IN ('Success', 'Failure') AND o.start_s IS NOT NULL
),
g AS (
  SELECT d, good,
    ROW_NUMBER() OVER (PARTITION BY d ORDER BY start_s, check_id)
    - ROW_NUMBER() OVER (PARTITION BY d, good ORDER BY start_s, check_id) AS grp
  FROM f
)
SELECT DISTINCT d AS day FROM g WHERE good GROUP BY d, grp HAVING COUNT(*) >= 3 ORDER BY day
