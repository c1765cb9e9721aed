SELECT id, check_id, state, time_s FROM autotests a
WHERE NOT EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = a.check_id AND p.state = 'Success')
