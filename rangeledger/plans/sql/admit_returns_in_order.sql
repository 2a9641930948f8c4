WITH RECURSIVE claims AS (
    SELECT call_id, row_number() OVER (ORDER BY turn) AS place,
           call_id IN (SELECT i.call_id FROM parse_range_lists i
                       JOIN claimed_return_ranges a ON a.range_min <= i.range_max AND i.range_min <= a.range_max) AS taken,
           coalesce((SELECT list(rival) FROM rival_creations r WHERE r.call_id = c.call_id), []) AS rivals
    FROM distinct_calls c
    WHERE kind = 'create' AND call_id NOT IN (SELECT call_id FROM parse_range_lists WHERE code <> 0)
), decided AS (
    SELECT 0::BIGINT AS place, []::BIGINT[] AS admitted
    UNION ALL
    SELECT c.place, if(taken OR list_has_any(rivals, list_append(admitted, call_id)), admitted, list_append(admitted, call_id))
    FROM decided d JOIN claims c ON c.place = d.place + 1
), winners AS (
    SELECT c.*, [earlier FOR earlier IN admitted IF earlier IN rivals][1] AS winner
    FROM claims c JOIN decided d ON d.place = c.place - 1
)
SELECT call_id,
       CASE WHEN taken THEN 'taken' WHEN winner IS NOT NULL THEN 'lost'
            WHEN call_id IN rivals THEN 'self_overlap' ELSE 'admitted' END AS outcome,
       if(taken, NULL, winner) AS lost_to
FROM winners
