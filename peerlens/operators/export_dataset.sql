SELECT 'peers' AS table_name, COUNT(*) AS rows_written FROM peers
UNION ALL
SELECT 'tasks' AS table_name, COUNT(*) AS rows_written FROM tasks
UNION ALL
SELECT 'checks' AS table_name, COUNT(*) AS rows_written FROM checks
UNION ALL
SELECT 'p2p' AS table_name, COUNT(*) AS rows_written FROM p2p
UNION ALL
SELECT 'autotests' AS table_name, COUNT(*) AS rows_written FROM autotests
UNION ALL
SELECT 'transferred_points' AS table_name, COUNT(*) AS rows_written FROM transferred_points
UNION ALL
SELECT 'friends' AS table_name, COUNT(*) AS rows_written FROM friends
UNION ALL
SELECT 'recommendations' AS table_name, COUNT(*) AS rows_written FROM recommendations
UNION ALL
SELECT 'xp' AS table_name, COUNT(*) AS rows_written FROM xp
UNION ALL
SELECT 'time_tracking' AS table_name, COUNT(*) AS rows_written FROM time_tracking
