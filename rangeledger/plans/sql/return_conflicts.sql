WITH witnesses AS (
    SELECT DISTINCT ON (a.return_id) a.return_id, CASE WHEN a.return_id = b.return_id THEN 1 ELSE 2 END AS code,
           a.range_min AS own_min, a.range_max AS own_max,
           b.return_id AS other_return_id, b.range_min AS other_min, b.range_max AS other_max
    FROM claimed_return_ranges a
    JOIN claimed_return_ranges b ON a.range_min <= b.range_max AND b.range_min <= a.range_max
    WHERE a.return_id <> b.return_id OR a.position <> b.position
    ORDER BY code DESC, other_return_id, other_min, other_max, own_min, own_max
)
SELECT * REPLACE (coalesce(code, 0) AS code)
FROM (SELECT DISTINCT return_id FROM claimed_return_ranges) LEFT JOIN witnesses USING (return_id)
