SELECT visit_date, COUNT(DISTINCT id) AS rows FROM time_tracking GROUP BY visit_date
