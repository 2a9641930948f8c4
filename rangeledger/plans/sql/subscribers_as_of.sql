SELECT DISTINCT call_id, c.msisdn, coalesce(m.matches, 0) AS matches,
       if(m.matches = 1, subscription_id, NULL) AS subscription_id, if(m.matches = 1, client_id, NULL) AS client_id,
       if(m.matches = 1, customer_id, NULL) AS customer_id
FROM distinct_calls c LEFT JOIN subscription_matches m USING (call_id)
WHERE kind IN ('find', 'activate')
