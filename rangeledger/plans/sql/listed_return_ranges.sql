-- Every element of every return's list.
SELECT return_id, visitor_id, status, position::INT AS position, r.range_min, r.range_max, r.denomination
FROM (SELECT *, unnest(ranges) AS r, generate_subscripts(ranges, 1) AS position FROM card_returns)
