WITH r AS (
  SELECT DISTINCT id, check_id, 'p2p' AS stage, state FROM p2p
  UNION ALL
  SELECT id, check_id, 'autotest', state FROM autotests
),
g AS (
  SELECT check_id, stage,
    COUNT(CASE WHEN state IS NULL OR state = 'Start' THEN 1 END) AS starts,
    COUNT(CASE WHEN state IN ('Success', 'Failure') THEN 1 END) AS results,
    COUNT(CASE WHEN state NOT IN ('Start', 'Success', 'Failure') THEN 1 END) AS others
  FROM r GROUP BY check_id, stage
)
SELECT * FROM g WHERE NOT (starts = 1 AND results <= 1 AND others = 0)
