WITH s AS (
  SELECT check_id, checking_peer, MIN(time_s) AS start_s
  FROM p2p WHERE state = 'Start' OR state IS NULL GROUP BY check_id, checking_peer
)
SELECT s.checking_peer, COUNT(*) AS reviews,
  quantile_cont(epoch_us(CAST(c.check_date AS TIMESTAMP) + to_seconds(s.start_s) - CAST(b.submitted_at AS TIMESTAMP)) / 1e6, 0.5) AS median_wait_s
FROM s JOIN checks c ON c.id = s.check_id JOIN check_submissions b ON b.check_id = s.check_id
GROUP BY s.checking_peer
