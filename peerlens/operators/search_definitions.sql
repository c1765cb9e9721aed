SELECT routine_id, name, routine_type, definition FROM routines
WHERE (routine_type = 'PROCEDURE' OR (routine_type = 'FUNCTION' AND NOT returns_set))
  AND strpos(definition, 'transferred_points') > 0
