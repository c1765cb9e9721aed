SELECT DISTINCT 'checks' AS table_name, 'peer' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.peer AS VARCHAR) AS missing_value
FROM checks x WHERE x.peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer)
UNION
SELECT DISTINCT 'checks' AS table_name, 'task' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.task AS VARCHAR) AS missing_value
FROM checks x WHERE x.task IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tasks y WHERE y.title = x.task)
UNION
SELECT DISTINCT 'p2p' AS table_name, 'check_id' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.check_id AS VARCHAR) AS missing_value
FROM p2p x WHERE x.check_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checks y WHERE y.id = x.check_id)
UNION
SELECT DISTINCT 'p2p' AS table_name, 'checking_peer' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.checking_peer AS VARCHAR) AS missing_value
FROM p2p x WHERE x.checking_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.checking_peer)
UNION
SELECT DISTINCT 'autotests' AS table_name, 'check_id' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.check_id AS VARCHAR) AS missing_value
FROM autotests x WHERE x.check_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checks y WHERE y.id = x.check_id)
UNION
SELECT DISTINCT 'transferred_points' AS table_name, 'checking_peer' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.checking_peer AS VARCHAR) AS missing_value
FROM transferred_points x WHERE x.checking_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.checking_peer)
UNION
SELECT DISTINCT 'transferred_points' AS table_name, 'checked_peer' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.checked_peer AS VARCHAR) AS missing_value
FROM transferred_points x WHERE x.checked_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.checked_peer)
UNION
SELECT DISTINCT 'friends' AS table_name, 'peer1' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.peer1 AS VARCHAR) AS missing_value
FROM friends x WHERE x.peer1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer1)
UNION
SELECT DISTINCT 'friends' AS table_name, 'peer2' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.peer2 AS VARCHAR) AS missing_value
FROM friends x WHERE x.peer2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer2)
UNION
SELECT DISTINCT 'recommendations' AS table_name, 'peer' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.peer AS VARCHAR) AS missing_value
FROM recommendations x WHERE x.peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer)
UNION
SELECT DISTINCT 'recommendations' AS table_name, 'recommended_peer' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.recommended_peer AS VARCHAR) AS missing_value
FROM recommendations x WHERE x.recommended_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.recommended_peer)
UNION
SELECT DISTINCT 'xp' AS table_name, 'check_id' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.check_id AS VARCHAR) AS missing_value
FROM xp x WHERE x.check_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checks y WHERE y.id = x.check_id)
UNION
SELECT DISTINCT 'time_tracking' AS table_name, 'peer' AS column_name, CAST(x.id AS VARCHAR) AS row_key, CAST(x.peer AS VARCHAR) AS missing_value
FROM time_tracking x WHERE x.peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer)
