WITH t AS (SELECT DISTINCT id, peer, visit_date, time_s, state FROM time_tracking),
n AS (
  SELECT *, LEAD(state) OVER w AS ns, LEAD(time_s) OVER w AS nt
  FROM t WINDOW w AS (PARTITION BY peer, visit_date ORDER BY time_s, id)
),
v AS (
  SELECT peer, date_trunc('month', visit_date) AS month,
    CASE WHEN ns = 2 THEN (nt - time_s) // 60 END AS minutes
  FROM n WHERE state = 1
)
SELECT peer, CAST(month AS DATE) AS month, COUNT(minutes) AS visits,
  CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes, COUNT(CASE WHEN minutes IS NULL THEN 1 END) AS open_entries
FROM v GROUP BY peer, month
