SELECT 'VISITOR' AS list_name,
       row_number() OVER (ORDER BY nullif(surname, '') NULLS LAST, nullif(first_name, '') NULLS LAST,
                                   nullif(patronymic, '') NULLS LAST, visitor_id) AS position,
       visitor_id AS entry_id, concat(surname, ' ', first_name, ' ', patronymic) AS label
FROM visitors
UNION ALL
SELECT kind, row_number() OVER (ORDER BY name NULLS LAST, tag NULLS LAST, code), code, name
FROM code_names WHERE kind = 'BANK'
UNION ALL
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY code), code, name
FROM code_names WHERE kind = 'PAYMENT' OR kind = 'STATUS' AND code NOT IN (500, 600)
UNION ALL
SELECT 'USER', row_number() OVER (ORDER BY user_id), user_id, nullif(display_name, '')
FROM staff WHERE deleted_at IS NULL
