SELECT recommended_peer, COUNT(DISTINCT peer) AS recommenders FROM recommendations
WHERE recommended_peer IS NOT NULL AND recommended_peer <> peer
GROUP BY recommended_peer
