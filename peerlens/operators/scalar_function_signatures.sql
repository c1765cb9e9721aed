WITH p AS (
  SELECT r.routine_id, r.name AS rname, u.p AS p
  FROM routines r, UNNEST(r.params) AS u(p)
  WHERE r.schema_name = 'public' AND r.routine_type = 'FUNCTION' AND NOT r.returns_set
    AND struct_extract(u.p, 'mode') = 'IN'
)
SELECT routine_id, rname AS name,
  rname || '(' || string_agg(concat_ws(' ', struct_extract(p, 'name'), struct_extract(p, 'data_type')), ', '
                             ORDER BY struct_extract(p, 'pos')) || ')' AS signature
FROM p GROUP BY routine_id, rname
