SELECT peer FROM (SELECT DISTINCT id, peer FROM time_tracking WHERE state = 1 AND time_s < 32400) e
GROUP BY peer HAVING COUNT(*) >= 20
