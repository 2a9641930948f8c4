SELECT call_id,
       'SALES' IN held AS has_sales, 'SECURITY' IN held AS has_security,
       'FINANCE' IN held AS has_finance, 'IT' IN held AS has_it,
       len(held) > 0 AS has_any_role, NOT 'RESTRICTED_MODE' IN held AS blocked
FROM (SELECT call_id, coalesce(roles, []) AS held FROM distinct_calls LEFT JOIN login_roles ON holder = upper(login))
