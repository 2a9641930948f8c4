WITH matched AS (
    SELECT call_id, CASE WHEN count(s.user_id) = 1 THEN min(s.user_id) END AS user_id
    FROM distinct_calls c LEFT JOIN staff s ON upper(s.login) = upper(trim(c.login, ' ')) AND s.login <> ''
    GROUP BY call_id
)
SELECT call_id, coalesce(m.user_id, -1) AS user_id,
       coalesce(nullif(display_name, ''), '?') AS user_name, b.name AS region
FROM matched m
LEFT JOIN staff s ON s.user_id = m.user_id
LEFT JOIN code_names b ON b.kind = 'BRANCH' AND b.code = s.branch
