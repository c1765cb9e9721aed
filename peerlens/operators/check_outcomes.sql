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
)
SELECT check_id, peer, task, check_date, CAST(start_s AS INTEGER) AS start_s, outcome FROM outcome
