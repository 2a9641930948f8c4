SELECT return_id, count(size) AS range_count, coalesce(sum(size), 0)::BIGINT AS card_count,
       coalesce(sum(size * denomination), 0)::BIGINT AS amount
FROM card_returns LEFT JOIN proper_return_ranges USING (return_id)
GROUP BY return_id
