SELECT peer, visit_date AS last_date, time_s AS last_s, state = 1 AS on_campus
FROM time_tracking WHERE state IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY peer ORDER BY visit_date DESC, time_s DESC, id DESC) = 1
