-- The moves that the workflow allows.
SELECT DISTINCT code AS old_status, unnest(next_codes) AS new_status FROM code_lists WHERE kind = 'STATUS'
