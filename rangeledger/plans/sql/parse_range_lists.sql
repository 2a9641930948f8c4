WITH pieces AS (
    SELECT *, regexp_extract_all(item, '[^-]+') AS parts, coalesce(parts[1], '0') AS low, coalesce(parts[2], low) AS high,
           length(item) <= 30 AND regexp_full_match(low, '[0-9]{1,10}') AND regexp_full_match(high, '[0-9]{1,10}') AS readable
    FROM range_list_items
)
SELECT call_id, position, if(readable, try_cast(low AS BIGINT), NULL) AS range_min,
       if(readable, try_cast(high AS BIGINT), NULL) AS range_max,
       CASE WHEN NOT readable THEN 20991 WHEN range_min = 0 OR range_min > range_max THEN 20003 ELSE 0 END AS code
FROM pieces
UNION ALL
SELECT call_id, 0, NULL, NULL, 20002 FROM distinct_calls ANTI JOIN range_list_items USING (call_id) WHERE kind = 'create'
