WITH r AS (
  SELECT p.check_id, p.checking_peer,
    COALESCE(bool_or(p.state = 'Success'), FALSE) AND NOT COALESCE(bool_or(p.state = 'Failure'), FALSE) AS passed
  FROM p2p p GROUP BY p.check_id, p.checking_peer HAVING bool_or(p.state = 'Start' OR p.state IS NULL)
),
d AS (
  SELECT r.checking_peer AS reviewer, c.peer AS reviewed, COUNT(*) AS n, COUNT(*) FILTER (r.passed) AS ok
  FROM r JOIN checks c ON c.id = r.check_id WHERE r.checking_peer <> c.peer GROUP BY ALL
)
SELECT a.reviewer AS peer_a, a.reviewed AS peer_b, a.n AS a_reviews, a.ok AS a_passed, b.n AS b_reviews, b.ok AS b_passed
FROM d a JOIN d b ON a.reviewer = b.reviewed AND a.reviewed = b.reviewer
WHERE a.reviewer < a.reviewed
