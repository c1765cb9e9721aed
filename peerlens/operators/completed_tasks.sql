SELECT c.peer, c.task, x.xp_amount AS xp
FROM xp x JOIN checks c ON c.id = x.check_id
