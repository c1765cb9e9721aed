SELECT 'peers' AS table_name, COUNT(*) AS rows_written, CAST((SELECT COUNT(DISTINCT name) FROM (SELECT nickname AS name FROM peers)) AS BIGINT) AS people FROM peers
UNION ALL SELECT 'tasks' AS table_name, COUNT(*) AS rows_written, CAST(0 AS BIGINT) AS people FROM tasks
UNION ALL SELECT 'checks' AS table_name, COUNT(*) AS rows_written, CAST((SELECT COUNT(DISTINCT name) FROM (SELECT peer AS name FROM checks)) AS BIGINT) AS people FROM checks
UNION ALL SELECT 'p2p' AS table_name, COUNT(*) AS rows_written, CAST((SELECT COUNT(DISTINCT name) FROM (SELECT checking_peer AS name FROM p2p)) AS BIGINT) AS people FROM p2p
UNION ALL SELECT 'autotests' AS table_name, COUNT(*) AS rows_written, CAST(0 AS BIGINT) AS people FROM autotests
UNION ALL SELECT 'transferred_points' AS table_name, COUNT(*) AS rows_written, CAST((SELECT COUNT(DISTINCT name) FROM (SELECT checking_peer AS name FROM transferred_points UNION ALL SELECT checked_peer AS name FROM transferred_points)) AS BIGINT) AS people FROM transferred_points
UNION ALL SELECT 'friends' AS table_name, COUNT(*) AS rows_written, CAST((SELECT COUNT(DISTINCT name) FROM (SELECT peer1 AS name FROM friends UNION ALL SELECT peer2 AS name FROM friends)) AS BIGINT) AS people FROM friends
UNION ALL SELECT 'recommendations' AS table_name, COUNT(*) AS rows_written, CAST((SELECT COUNT(DISTINCT name) FROM (SELECT peer AS name FROM recommendations UNION ALL SELECT recommended_peer AS name FROM recommendations)) AS BIGINT) AS people FROM recommendations
UNION ALL SELECT 'xp' AS table_name, COUNT(*) AS rows_written, CAST(0 AS BIGINT) AS people FROM xp
UNION ALL SELECT 'time_tracking' AS table_name, COUNT(*) AS rows_written, CAST((SELECT COUNT(DISTINCT name) FROM (SELECT peer AS name FROM time_tracking)) AS BIGINT) AS people FROM time_tracking
