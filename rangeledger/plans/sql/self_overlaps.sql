SELECT return_id, a.position AS position_a, b.position AS position_b,
       greatest(a.range_min, b.range_min) AS shared_min, least(a.range_max, b.range_max) AS shared_max,
       shared_max - shared_min + 1 AS shared_count
FROM proper_return_ranges a JOIN proper_return_ranges b USING (return_id)
WHERE a.position < b.position AND shared_count > 0
