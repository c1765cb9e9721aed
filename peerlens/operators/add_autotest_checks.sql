WITH r AS (SELECT * FROM review_requests WHERE stage = 'autotest'),
v AS (
  SELECT r.*,
    CASE WHEN r.checked_peer NOT IN (SELECT nickname FROM peers) OR r.task NOT IN (SELECT title FROM tasks)
           OR r.state IS NULL OR r.state NOT IN ('Start', 'Success', 'Failure') THEN 'invalid_request' END AS pre
  FROM r
),
cand AS (
  SELECT c.id, c.peer, c.task, c.check_date, MAX(p.time_s) AS st
  FROM checks c JOIN p2p p ON p.check_id = c.id AND p.state = 'Success'
  GROUP BY c.id, c.peer, c.task, c.check_date
),
pick AS (
  SELECT v.seq,
    (SELECT cand.id FROM cand WHERE cand.peer = v.checked_peer AND cand.task = v.task
     ORDER BY cand.check_date DESC, cand.st DESC, cand.id DESC LIMIT 1) AS target
  FROM v WHERE v.pre IS NULL
),
dec AS (
  SELECT v.seq, COALESCE(v.pre, CASE WHEN pick.target IS NULL THEN 'no_passed_review' END) AS reason, pick.target
  FROM v LEFT JOIN pick ON pick.seq = v.seq
)
SELECT seq, reason IS NULL AS accepted, reason,
  CAST(CASE WHEN reason IS NULL THEN target END AS BIGINT) AS check_id,
  CAST(CASE WHEN reason IS NULL THEN
    (SELECT COALESCE(MAX(id), 0) FROM autotests) + (SELECT COUNT(*) FROM dec e WHERE e.reason IS NULL AND e.seq <= dec.seq)
  END AS BIGINT) AS autotest_id
FROM dec
