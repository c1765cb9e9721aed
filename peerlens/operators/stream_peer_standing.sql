WITH outcome AS (
  SELECT c.id, c.peer, c.task,
    CASE
      WHEN c.id IN (SELECT check_id FROM p2p WHERE state = 'Failure' UNION ALL SELECT check_id FROM autotests WHERE state = 'Failure') THEN 'Failure'
      WHEN c.id IN (SELECT check_id FROM p2p WHERE state = 'Success')
        AND (c.id NOT IN (SELECT check_id FROM autotests) OR c.id IN (SELECT check_id FROM autotests WHERE state = 'Success')) THEN 'Success'
      ELSE 'Pending'
    END AS outcome
  FROM checks c
),
reviews AS (
  SELECT DISTINCT p.id, p.checking_peer, o.peer FROM p2p p JOIN outcome o ON o.id = p.check_id WHERE p.state IS NULL OR p.state = 'Start'
),
parts AS (
  SELECT peer, CAST(outcome = 'Success' AS INT) AS s, CAST(outcome = 'Failure' AS INT) AS f, CAST(outcome = 'Pending' AS INT) AS w, 0 AS xp, 0 AS points FROM outcome
  UNION ALL
  SELECT o.peer, 0, 0, 0, x.xp_amount, 0
  FROM (SELECT DISTINCT * FROM xp) x JOIN outcome o ON o.id = x.check_id JOIN tasks t ON t.title = o.task
  WHERE o.outcome = 'Success' AND x.xp_amount <= t.max_xp
  UNION ALL SELECT checking_peer, 0, 0, 0, 0, 1 FROM reviews
  UNION ALL SELECT peer, 0, 0, 0, 0, -1 FROM reviews
)
SELECT peer, CAST(sum(s) AS BIGINT) AS successes, CAST(sum(f) AS BIGINT) AS failures, CAST(sum(w) AS BIGINT) AS pending,
  CAST(sum(xp) AS BIGINT) AS xp, CAST(sum(points) AS BIGINT) AS points
FROM parts GROUP BY peer
