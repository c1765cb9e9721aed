SELECT visit_date, COUNT(DISTINCT peer) AS peers, COUNT(*) AS entries
FROM (SELECT DISTINCT id, peer, visit_date FROM time_tracking WHERE state = 1) e
GROUP BY visit_date
