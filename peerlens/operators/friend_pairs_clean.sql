SELECT CASE WHEN peer1 < peer2 THEN peer1 ELSE peer2 END AS peer_a,
       CASE WHEN peer1 < peer2 THEN peer2 ELSE peer1 END AS peer_b,
       COUNT(*) AS rows
FROM friends WHERE peer1 <> peer2
GROUP BY 1, 2
