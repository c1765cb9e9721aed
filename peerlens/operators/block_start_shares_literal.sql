WITH g AS (
  SELECT (SELECT COUNT(*) FROM peers) AS n,
    (SELECT COUNT(*) FROM peers p WHERE EXISTS (SELECT 1 FROM checks c WHERE c.peer = p.nickname AND starts_with(c.task, 'SQL'))) AS s1,
    (SELECT COUNT(*) FROM peers p WHERE EXISTS (SELECT 1 FROM checks c WHERE c.peer = p.nickname AND starts_with(c.task, 'A'))) AS s2,
    (SELECT COUNT(*) FROM peers p WHERE EXISTS (SELECT 1 FROM checks c WHERE c.peer = p.nickname AND starts_with(c.task, 'SQL'))
                                    AND EXISTS (SELECT 1 FROM checks c WHERE c.peer = p.nickname AND starts_with(c.task, 'A'))) AS bo
)
SELECT CAST((sign(s1) * ((200000 * abs(s1) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(10,3)) AS started_block1, CAST((sign(s2) * ((200000 * abs(s2) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(10,3)) AS started_block2,
       CAST((sign(bo) * ((200000 * abs(bo) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(10,3)) AS started_both, CAST((sign((n - s1 - s2 - bo)) * ((200000 * abs((n - s1 - s2 - bo)) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(10,3)) AS started_neither
FROM g
