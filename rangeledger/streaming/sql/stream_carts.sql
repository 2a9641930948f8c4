SELECT session_id, expires_at, count(*) AS range_count, sum(card_count)::BIGINT AS card_count,
       sum(amount)::BIGINT AS amount
FROM update_carts
JOIN (SELECT session_id, max(call_ts) + INTERVAL 168 HOUR AS expires_at
      FROM distinct_calls WHERE kind = 'logon' GROUP BY session_id) USING (session_id)
WHERE expires_at >= (SELECT max(call_ts) FROM desk_calls WHERE kind IN ('logon', 'check'))
GROUP BY ALL
