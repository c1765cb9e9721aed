SELECT p.checking_peer, c.check_date AS day, COUNT(*) AS reviews
FROM (SELECT DISTINCT id, check_id, checking_peer FROM p2p WHERE state IS NULL OR state = 'Start') p
JOIN checks c ON c.id = p.check_id
GROUP BY p.checking_peer, c.check_date
