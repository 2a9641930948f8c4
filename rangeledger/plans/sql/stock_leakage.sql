SELECT return_id, position, count(*) AS leaked_count, min(serial) AS first_serial, max(serial) AS last_serial,
       sum(denomination)::BIGINT AS leaked_amount
FROM returned_serials SEMI JOIN stock_ranges w ON serial BETWEEN w.range_min AND w.range_max
WHERE status <> 400
GROUP BY ALL
