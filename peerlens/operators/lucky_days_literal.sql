WITH s AS (
  SELECT check_id, state, time_s FROM p2p
  UNION
  SELECT check_id, state, time_s FROM autotests
),
f AS (
  SELECT s.check_id, s.state, s.time_s, c.check_date AS d, COALESCE(s.state = 'Success', FALSE) AS good
  FROM s JOIN checks c ON c.id = s.check_id
),
g AS (
  SELECT d, good,
    ROW_NUMBER() OVER (PARTITION BY d ORDER BY time_s, check_id, state NULLS LAST)
    - ROW_NUMBER() OVER (PARTITION BY d, good ORDER BY time_s, check_id, state NULLS LAST) AS grp
  FROM f
)
SELECT DISTINCT d AS day FROM g WHERE good GROUP BY d, grp HAVING COUNT(*) >= 3 ORDER BY day
