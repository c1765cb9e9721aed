WITH totals AS (
  SELECT c.peer, CAST(SUM(x.xp_amount) AS BIGINT) AS xp
  FROM xp x JOIN checks c ON c.id = x.check_id
  GROUP BY c.peer
)
SELECT t.peer, t.xp, CAST(1 + (SELECT COUNT(*) FROM totals u WHERE u.xp > t.xp) AS INTEGER) AS rank
FROM totals t
WHERE (SELECT COUNT(*) FROM totals u WHERE u.xp > t.xp) < 10
