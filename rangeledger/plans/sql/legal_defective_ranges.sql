SELECT call_id, count(p.serial) AS plain_count, count(*) FILTER (p.status = 5) AS sold_count,
       count(d.card_id) AS returnable_count,
       plain_count > 0 AND plain_count = sold_count + returnable_count AS legal
FROM checkable_ranges
LEFT JOIN plain_cards p ON p.serial BETWEEN range_min AND range_max
LEFT JOIN refresh_returnable_defective d ON d.card_id = p.card_id
GROUP BY call_id
