SELECT return_id, position, range_min, range_max, denomination
FROM proper_return_ranges
WHERE status NOT IN (SELECT code FROM code_lists WHERE kind = 'STATUS' AND upper(tag) = 'CANCELED')
