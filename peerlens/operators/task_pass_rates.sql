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
g AS (
  SELECT t.title AS task,
    COUNT(o.check_id) AS checks,
    COUNT(CASE WHEN o.outcome = 'Success' THEN 1 END) AS successes,
    COUNT(CASE WHEN o.outcome = 'Failure' THEN 1 END) AS failures,
    COUNT(CASE WHEN o.outcome = 'Pending' THEN 1 END) AS pending
  FROM tasks t LEFT JOIN outcome o ON o.task = t.title
  GROUP BY t.title
)
SELECT task, checks, successes, failures, pending,
  CAST((sign(successes) * ((200000 * abs(successes) + NULLIF(successes + failures, 0)) // (2 * NULLIF(successes + failures, 0)))) / 1000.0 AS DECIMAL(9,3)) AS pass_rate
FROM g
