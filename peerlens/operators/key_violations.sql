SELECT 'peers' AS table_name, 'duplicate_key' AS rule, CAST(nickname AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM peers WHERE nickname IS NOT NULL GROUP BY nickname HAVING COUNT(*) > 1
UNION ALL
SELECT 'peers', 'null_key', NULL, COUNT(*) FROM peers WHERE nickname IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'tasks' AS table_name, 'duplicate_key' AS rule, CAST(title AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM tasks WHERE title IS NOT NULL GROUP BY title HAVING COUNT(*) > 1
UNION ALL
SELECT 'tasks', 'null_key', NULL, COUNT(*) FROM tasks WHERE title IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'checks' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM checks WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'checks', 'null_key', NULL, COUNT(*) FROM checks WHERE id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'p2p' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM p2p WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'p2p', 'null_key', NULL, COUNT(*) FROM p2p WHERE id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'autotests' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM autotests WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'autotests', 'null_key', NULL, COUNT(*) FROM autotests WHERE id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'transferred_points' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM transferred_points WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'transferred_points', 'null_key', NULL, COUNT(*) FROM transferred_points WHERE id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'friends' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM friends WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'friends', 'null_key', NULL, COUNT(*) FROM friends WHERE id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'recommendations' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM recommendations WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'recommendations', 'null_key', NULL, COUNT(*) FROM recommendations WHERE id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'xp' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM xp WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'xp', 'null_key', NULL, COUNT(*) FROM xp WHERE id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'time_tracking' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM time_tracking WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'time_tracking', 'null_key', NULL, COUNT(*) FROM time_tracking WHERE id IS NULL HAVING COUNT(*) > 0
