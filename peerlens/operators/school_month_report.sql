WITH c AS (
  SELECT *, CAST(date_trunc('month', check_date) AS DATE) AS month,
    id IN (SELECT check_id FROM p2p WHERE state = 'Failure') OR id IN (SELECT check_id FROM autotests WHERE state = 'Failure') AS failed,
    id IN (SELECT check_id FROM p2p WHERE state = 'Success')
      AND (id NOT IN (SELECT check_id FROM autotests) OR id IN (SELECT check_id FROM autotests WHERE state = 'Success')) AS passed
  FROM checks
),
e AS (SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, peer FROM time_tracking WHERE state = 1),
m AS (SELECT month FROM c UNION SELECT month FROM e)
SELECT month,
  (SELECT COUNT(*) FROM c WHERE c.month = m.month) AS checks,
  (SELECT COUNT(*) FROM c WHERE c.month = m.month AND passed AND NOT failed) AS successes,
  (SELECT COUNT(*) FROM c WHERE c.month = m.month AND failed) AS failures,
  (SELECT COUNT(DISTINCT peer) FROM c WHERE c.month = m.month) AS active_peers,
  (SELECT COUNT(DISTINCT checking_peer) FROM p2p JOIN c ON c.id = check_id WHERE c.month = m.month) AS reviewers,
  CAST(COALESCE((SELECT SUM(xp_amount) FROM xp JOIN c ON c.id = check_id WHERE c.month = m.month), 0) AS BIGINT) AS xp,
  (SELECT COUNT(DISTINCT peer) FROM e WHERE e.month = m.month) AS campus_peers
FROM m
