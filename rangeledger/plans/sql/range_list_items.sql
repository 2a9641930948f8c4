-- The non-empty items of each create call's list.
SELECT call_id, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
FROM (SELECT call_id, regexp_extract_all(replace(range_list, ' ', ''), '[^;]+') AS items
      FROM distinct_calls WHERE kind = 'create')
