WITH r AS (
  SELECT p.check_id, p.checking_peer, NOT bool_or(p.state = 'Failure') AS passed
  FROM p2p p WHERE p.state IN ('Success', 'Failure') GROUP BY p.check_id, p.checking_peer
),
rv AS (SELECT r.*, c.task FROM r JOIN checks c ON c.id = r.check_id),
n AS (SELECT task, AVG(CASE WHEN passed THEN 1.0 ELSE 0.0 END) AS task_share FROM rv GROUP BY task),
g AS (
  SELECT rv.checking_peer, COUNT(*) AS finished_reviews, SUM(CASE WHEN passed THEN 1 ELSE 0 END) AS ok,
    AVG(n.task_share) AS expected
  FROM rv JOIN n ON n.task = rv.task GROUP BY rv.checking_peer
)
SELECT checking_peer, finished_reviews,
  ROUND(ok * 100.0 / finished_reviews, 3) AS pass_share,
  ROUND(expected * 100.0, 3) AS expected_share,
  ROUND(ok * 100.0 / finished_reviews - expected * 100.0, 3) AS bias
FROM g
