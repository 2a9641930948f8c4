WITH moves AS (
    SELECT history_id, return_id, user_id, lag(status) OVER (PARTITION BY return_id ORDER BY history_id) AS old_status,
           status AS new_status, coalesce(r.roles, []) AS held
    FROM return_history LEFT JOIN staff USING (user_id) LEFT JOIN login_roles r ON holder = upper(login)
)
SELECT m.* EXCLUDE (held),
       CASE WHEN [m.old_status, m.new_status] IN ([150, 500], [500, 600]) THEN NULL
            WHEN e.old_status IS NULL
                 AND NOT ('IT' IN held AND m.old_status IN (300, 400) AND m.new_status IN (100, 200)) THEN 30004
            WHEN [m.old_status, m.new_status] IN ([100, 150], [150, 100]) AND NOT 'SECURITY' IN held THEN 30034
            WHEN m.new_status = 200 AND NOT 'FINANCE' IN held THEN 30035
            WHEN m.new_status = 300 AND NOT list_has_any(held, ['SALES', 'FINANCE']) THEN 30036
            WHEN m.old_status = 300 AND NOT 'SALES' IN held THEN 30037 END AS code
FROM moves m LEFT JOIN workflow_edges e ON e.old_status = m.old_status AND e.new_status = m.new_status
WHERE m.old_status <> m.new_status AND code IS NOT NULL
