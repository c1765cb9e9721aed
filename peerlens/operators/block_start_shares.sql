WITH b AS (SELECT title, regexp_extract(title, '^([^0-9]*)', 1) AS blk FROM tasks),
f AS (
  SELECT p.nickname,
    EXISTS (SELECT 1 FROM checks c JOIN b ON b.title = c.task WHERE c.peer = p.nickname AND b.blk = 'SQL') AS s1,
    EXISTS (SELECT 1 FROM checks c JOIN b ON b.title = c.task WHERE c.peer = p.nickname AND b.blk = 'A') AS s2
  FROM peers p
),
g AS (
  SELECT COUNT(*) AS n,
    SUM(CASE WHEN s1 AND NOT s2 THEN 1 ELSE 0 END) AS o1,
    SUM(CASE WHEN s2 AND NOT s1 THEN 1 ELSE 0 END) AS o2,
    SUM(CASE WHEN s1 AND s2 THEN 1 ELSE 0 END) AS bo,
    SUM(CASE WHEN NOT s1 AND NOT s2 THEN 1 ELSE 0 END) AS ne
  FROM f
)
SELECT CAST((sign(o1) * ((200000 * abs(o1) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(9,3)) AS started_block1, CAST((sign(o2) * ((200000 * abs(o2) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(9,3)) AS started_block2,
       CAST((sign(bo) * ((200000 * abs(bo) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(9,3)) AS started_both, CAST((sign(ne) * ((200000 * abs(ne) + NULLIF(n, 0)) // (2 * NULLIF(n, 0)))) / 1000.0 AS DECIMAL(9,3)) AS started_neither
FROM g
