SELECT peer, CAST(SUM(v) AS BIGINT) AS points_change
FROM (
  SELECT checking_peer AS peer, COALESCE(points_amount, 0) AS v FROM transferred_points
  UNION ALL
  SELECT checked_peer, -COALESCE(points_amount, 0) FROM transferred_points
) legs
GROUP BY peer
ORDER BY points_change DESC, peer
