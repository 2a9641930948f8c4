SELECT DISTINCT ON (call_id) call_id, (a.return_id IS NOT NULL)::INT AS code,
       count(a.return_id) OVER (PARTITION BY call_id) AS overlap_count,
       a.return_id, a.range_min AS other_min, a.range_max AS other_max
FROM checkable_ranges c
LEFT JOIN claimed_return_ranges a ON a.range_min <= c.range_max AND c.range_min <= a.range_max
ORDER BY a.return_id, a.range_min, a.range_max
