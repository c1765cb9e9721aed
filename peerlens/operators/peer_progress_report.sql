WITH outcome AS (
  SELECT c.id AS check_id, c.peer, c.task, c.check_date,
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
x AS (
  SELECT c.peer, SUM(xp.xp_amount) AS total_xp, COUNT(DISTINCT c.task) AS tasks_completed
  FROM xp JOIN checks c ON c.id = xp.check_id GROUP BY c.peer
),
o AS (
  SELECT peer,
    COUNT(CASE WHEN outcome = 'Success' THEN 1 END) AS s,
    COUNT(CASE WHEN outcome = 'Failure' THEN 1 END) AS f,
    COUNT(CASE WHEN outcome = 'Pending' THEN 1 END) AS p
  FROM outcome GROUP BY peer
),
pc AS (
  SELECT peer, SUM(v) AS v FROM (
    SELECT checking_peer AS peer, COALESCE(points_amount, 0) AS v FROM transferred_points
    UNION ALL SELECT checked_peer, -COALESCE(points_amount, 0) FROM transferred_points
  ) l GROUP BY peer
)
SELECT pe.nickname AS peer,
  CAST(COALESCE(x.total_xp, 0) AS BIGINT) AS total_xp,
  CAST(COALESCE(x.tasks_completed, 0) AS BIGINT) AS tasks_completed,
  CAST(COALESCE(o.s, 0) AS BIGINT) AS checks_success,
  CAST(COALESCE(o.f, 0) AS BIGINT) AS checks_failure,
  CAST(COALESCE(o.p, 0) AS BIGINT) AS checks_pending,
  CAST(COALESCE(pc.v, 0) AS BIGINT) AS points_change
FROM peers pe
LEFT JOIN x ON x.peer = pe.nickname
LEFT JOIN o ON o.peer = pe.nickname
LEFT JOIN pc ON pc.peer = pe.nickname
