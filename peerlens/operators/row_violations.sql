SELECT DISTINCT table_name, row_key, rule, column_name FROM (
SELECT 'peers' AS table_name, CAST(nickname AS VARCHAR) AS row_key, 'not_null' AS rule, 'birthday' AS column_name FROM peers WHERE birthday IS NULL
UNION ALL
SELECT 'tasks' AS table_name, CAST(title AS VARCHAR) AS row_key, 'not_null' AS rule, 'max_xp' AS column_name FROM tasks WHERE max_xp IS NULL
UNION ALL
SELECT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'peer' AS column_name FROM checks WHERE peer IS NULL
UNION ALL
SELECT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'task' AS column_name FROM checks WHERE task IS NULL
UNION ALL
SELECT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'check_date' AS column_name FROM checks WHERE check_date IS NULL
UNION ALL
SELECT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'check_id' AS column_name FROM p2p WHERE check_id IS NULL
UNION ALL
SELECT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'checking_peer' AS column_name FROM p2p WHERE checking_peer IS NULL
UNION ALL
SELECT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'time_s' AS column_name FROM p2p WHERE time_s IS NULL
UNION ALL
SELECT 'autotests' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'check_id' AS column_name FROM autotests WHERE check_id IS NULL
UNION ALL
SELECT 'autotests' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'time_s' AS column_name FROM autotests WHERE time_s IS NULL
UNION ALL
SELECT 'transferred_points' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'checking_peer' AS column_name FROM transferred_points WHERE checking_peer IS NULL
UNION ALL
SELECT 'transferred_points' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'checked_peer' AS column_name FROM transferred_points WHERE checked_peer IS NULL
UNION ALL
SELECT 'friends' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'peer1' AS column_name FROM friends WHERE peer1 IS NULL
UNION ALL
SELECT 'friends' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'peer2' AS column_name FROM friends WHERE peer2 IS NULL
UNION ALL
SELECT 'recommendations' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'peer' AS column_name FROM recommendations WHERE peer IS NULL
UNION ALL
SELECT 'xp' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'check_id' AS column_name FROM xp WHERE check_id IS NULL
UNION ALL
SELECT 'xp' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'xp_amount' AS column_name FROM xp WHERE xp_amount IS NULL
UNION ALL
SELECT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'id' AS column_name FROM time_tracking WHERE id IS NULL
UNION ALL
SELECT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'peer' AS column_name FROM time_tracking WHERE peer IS NULL
UNION ALL
SELECT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'visit_date' AS column_name FROM time_tracking WHERE visit_date IS NULL
UNION ALL
SELECT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'time_s' AS column_name FROM time_tracking WHERE time_s IS NULL
UNION ALL
SELECT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'state' AS column_name FROM time_tracking WHERE state IS NULL
UNION ALL
SELECT 'p2p', CAST(id AS VARCHAR), 'bad_state', 'state' FROM p2p WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure')
UNION ALL
SELECT 'autotests', CAST(id AS VARCHAR), 'bad_state', 'state' FROM autotests WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure')
UNION ALL
SELECT 'transferred_points', CAST(id AS VARCHAR), 'self_transfer', 'checked_peer' FROM transferred_points WHERE checked_peer = checking_peer
UNION ALL
SELECT 'transferred_points', CAST(id AS VARCHAR), 'points_not_positive', 'points_amount' FROM transferred_points WHERE points_amount <= 0
UNION ALL
SELECT 'recommendations', CAST(id AS VARCHAR), 'self_recommendation', 'recommended_peer' FROM recommendations WHERE recommended_peer = peer
UNION ALL
SELECT 'time_tracking', CAST(id AS VARCHAR), 'bad_visit_state', 'state' FROM time_tracking WHERE state NOT IN (1, 2)
) v
