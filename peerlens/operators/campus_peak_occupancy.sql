WITH t AS (SELECT DISTINCT id, peer, visit_date, time_s, state FROM time_tracking),
n AS (
  SELECT *, LEAD(state) OVER w AS next_state, LEAD(time_s) OVER w AS exit_s
  FROM t WINDOW w AS (PARTITION BY peer, visit_date ORDER BY time_s, id)
),
v AS (SELECT visit_date, peer, time_s AS entry_s, exit_s FROM n WHERE state = 1 AND next_state = 2 AND exit_s > time_s),
-- the number present can only reach a new high in a second somebody enters
present AS (
  SELECT e.visit_date, e.entry_s, COUNT(*) AS n
  FROM (SELECT DISTINCT visit_date, entry_s FROM v) e
  JOIN v ON v.visit_date = e.visit_date AND v.entry_s <= e.entry_s AND e.entry_s < v.exit_s
  GROUP BY e.visit_date, e.entry_s
)
SELECT visit_date, MAX(n) AS peak, CAST(arg_min(entry_s, (-n, entry_s)) AS INTEGER) AS peak_s
FROM present GROUP BY visit_date
