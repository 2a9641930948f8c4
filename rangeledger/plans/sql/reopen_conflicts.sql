SELECT DISTINCT ON (r.return_id) r.return_id, CASE WHEN b.return_id IS NULL THEN 0 ELSE 30011 END AS code,
       b.return_id AS other_return_id, b.range_min AS other_min, b.range_max AS other_max
FROM card_returns r
LEFT JOIN proper_return_ranges a ON a.return_id = r.return_id
LEFT JOIN claimed_return_ranges b ON a.range_min <= b.range_max AND b.range_min <= a.range_max
WHERE r.status = 400
ORDER BY other_return_id NULLS LAST, other_min, other_max
