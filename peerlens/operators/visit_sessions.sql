WITH t AS (SELECT DISTINCT id, peer, visit_date, time_s, state FROM time_tracking),
n AS (
  SELECT *, LEAD(state) OVER w AS next_state, LEAD(time_s) OVER w AS next_time
  FROM t WINDOW w AS (PARTITION BY peer, visit_date ORDER BY time_s, id)
)
SELECT id AS entry_id, peer, visit_date, time_s AS entry_s,
  CASE WHEN next_state = 2 THEN next_time END AS exit_s,
  CAST(CASE WHEN next_state = 2 THEN (next_time - time_s) // 60 END AS INTEGER) AS minutes
FROM n WHERE state = 1
