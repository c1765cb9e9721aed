SELECT r.routine_id, struct_extract(u.p, 'pos') AS pos, r.name, r.routine_type, r.definition
FROM routines r, UNNEST(r.params) AS u(p)
WHERE (r.routine_type = 'PROCEDURE' OR (r.routine_type = 'FUNCTION' AND NOT r.returns_set))
  AND r.definition LIKE '%_tmp%'
