WITH outcome AS (
  SELECT c.id AS check_id,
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
a AS (SELECT DISTINCT id, check_id, xp_amount FROM xp),
d AS (
  SELECT a.id, a.check_id, a.xp_amount,
    CASE WHEN t.max_xp IS NULL THEN 'unknown_check'
         WHEN a.xp_amount > t.max_xp THEN 'exceeds_max_xp'
         WHEN o.outcome <> 'Success' THEN 'check_not_successful' END AS reason
  FROM a LEFT JOIN checks c ON c.id = a.check_id LEFT JOIN tasks t ON t.title = c.task
  LEFT JOIN outcome o ON o.check_id = a.check_id
)
SELECT id, check_id, xp_amount, reason IS NULL AS accepted, reason FROM d
