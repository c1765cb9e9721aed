WITH s AS (
  SELECT check_id, time_s, checking_peer,
    ROW_NUMBER() OVER (PARTITION BY check_id ORDER BY time_s, id) AS k
  FROM p2p WHERE state IS NULL OR state = 'Start'
),
r AS (
  SELECT check_id, time_s, state,
    ROW_NUMBER() OVER (PARTITION BY check_id ORDER BY time_s, CASE WHEN state = 'Failure' THEN 0 ELSE 1 END) AS k
  FROM p2p WHERE state IN ('Success', 'Failure')
)
SELECT s.check_id, s.checking_peer, s.time_s AS start_s, r.time_s AS end_s,
  CAST(r.time_s - s.time_s AS INTEGER) AS duration_s, r.state AS result
FROM s JOIN r ON r.check_id = s.check_id AND r.k = 1
WHERE s.k = 1 AND s.check_id IN (SELECT id FROM checks)
