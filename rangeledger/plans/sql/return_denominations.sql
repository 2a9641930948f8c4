SELECT return_id, denomination, sum(size)::BIGINT AS card_count FROM proper_return_ranges GROUP BY ALL
