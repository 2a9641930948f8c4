WITH billed AS (
    SELECT call_id, 0 AS code, 'billing' AS source,
           list_max([n.value FOR n IN names IF n.lang = 1 AND n.field = 'surname']) AS surname,
           list_max([n.value FOR n IN names IF n.lang = 1 AND n.field = 'name']) AS first_name,
           list_max([n.value FOR n IN names IF n.lang = 1 AND n.field = 'patronymic']) AS patronymic,
           passport, address
    FROM subscription_matches JOIN distinct_calls USING (call_id)
    WHERE kind = 'find' AND matches = 1
), answers AS (
    SELECT * FROM billed
    UNION ALL
    SELECT call_id, if(v.visitor_id IS NULL, 3, 0), if(v.visitor_id IS NULL, NULL, 'visitor'),
           surname, first_name, patronymic, passport, address
    FROM distinct_calls c ANTI JOIN billed USING (call_id) LEFT JOIN visitors v ON v.visitor_id = c.visitor_id
    WHERE kind = 'find'
)
SELECT call_id, code, source, nullif(surname, '') AS surname, nullif(first_name, '') AS first_name,
       nullif(patronymic, '') AS patronymic, nullif(passport, '') AS passport, nullif(address, '') AS address
FROM answers
