-- Pairs of create calls that list a common serial. A call pairs with itself only through two items.
SELECT DISTINCT a.call_id, b.call_id AS rival
FROM parse_range_lists a JOIN parse_range_lists b ON a.range_min <= b.range_max AND b.range_min <= a.range_max
WHERE a.code = 0 AND b.code = 0 AND (a.call_id <> b.call_id OR a.position <> b.position)
