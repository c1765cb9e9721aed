WITH d AS (SELECT DISTINCT c.peer, c.task FROM checks c JOIN xp ON xp.check_id = c.id)
(SELECT peer FROM d WHERE task = 'C2_text_stats'
 INTERSECT
 SELECT peer FROM d WHERE task = 'C3_ring_buffer')
EXCEPT
SELECT peer FROM d WHERE task = 'C5_tiny_printf'
