WITH r AS (SELECT * FROM review_requests WHERE stage = 'p2p'),
v AS (
  SELECT r.*,
    CASE WHEN r.checking_peer IS NULL OR r.checking_peer NOT IN (SELECT nickname FROM peers)
           OR r.checked_peer NOT IN (SELECT nickname FROM peers) OR r.task NOT IN (SELECT title FROM tasks)
           OR r.state IS NULL OR r.state NOT IN ('Start', 'Success', 'Failure') THEN 'invalid_request'
         WHEN r.checking_peer = r.checked_peer THEN 'self_review' END AS pre
  FROM r
),
openrev AS (
  SELECT p.checking_peer, c.peer AS checked_peer, c.task, c.id, c.check_date
  FROM checks c JOIN p2p p ON p.check_id = c.id
  GROUP BY p.checking_peer, c.peer, c.task, c.id, c.check_date
  HAVING COUNT(CASE WHEN p.state IS NULL OR p.state = 'Start' THEN 1 END) > 0
     AND COUNT(CASE WHEN p.state IN ('Success', 'Failure') THEN 1 END) = 0
),
op AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY checking_peer, checked_peer, task ORDER BY check_date DESC, id DESC) AS k
    FROM openrev
  ) x WHERE k = 1
),
w AS (
  SELECT v.*,
    LAG(v.state) OVER (PARTITION BY v.checking_peer, v.checked_peer, v.task ORDER BY v.seq) AS lg,
    ROW_NUMBER() OVER (PARTITION BY v.checking_peer, v.checked_peer, v.task ORDER BY v.seq) AS rn
  FROM v WHERE pre IS NULL
),
d AS (
  SELECT w.seq, w.checking_peer, w.checked_peer, w.task, w.state, op.id AS open_id,
    COALESCE(w.lg, CASE WHEN w.rn = 1 AND op.id IS NOT NULL THEN 'Start' END) AS prev
  FROM w LEFT JOIN op ON op.checking_peer = w.checking_peer AND op.checked_peer = w.checked_peer AND op.task = w.task
),
dec AS (
  SELECT seq, checking_peer, checked_peer, task, state, open_id,
    CASE WHEN state = 'Start' AND prev = 'Start' THEN 'review_already_open'
         WHEN state <> 'Start' AND (prev IS NULL OR prev <> 'Start') THEN 'no_open_review' END AS reason
  FROM d
  UNION ALL
  SELECT seq, checking_peer, checked_peer, task, state, NULL, pre FROM v WHERE pre IS NOT NULL
),
num AS (
  SELECT dec.*,
    CASE WHEN reason IS NULL AND state = 'Start' THEN
      (SELECT COALESCE(MAX(id), 0) FROM checks)
      + (SELECT COUNT(*) FROM dec e WHERE e.reason IS NULL AND e.state = 'Start' AND e.seq <= dec.seq) END AS new_check,
    CASE WHEN reason IS NULL THEN
      (SELECT COALESCE(MAX(id), 0) FROM p2p) + (SELECT COUNT(*) FROM dec e WHERE e.reason IS NULL AND e.seq <= dec.seq) END AS p2p_id
  FROM dec
)
SELECT n.seq, n.reason IS NULL AS accepted, n.reason,
  CAST(CASE WHEN n.reason IS NOT NULL THEN NULL
       WHEN n.state = 'Start' THEN n.new_check
       ELSE COALESCE(
         (SELECT m.new_check FROM num m
          WHERE m.checking_peer = n.checking_peer AND m.checked_peer = n.checked_peer AND m.task = n.task
            AND m.seq < n.seq AND m.new_check IS NOT NULL
          ORDER BY m.seq DESC LIMIT 1),
         n.open_id) END AS BIGINT) AS check_id,
  CAST(n.p2p_id AS BIGINT) AS p2p_id
FROM num n
