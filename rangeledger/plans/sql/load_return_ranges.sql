SELECT return_id, position, range_min, range_max, denomination,
       CASE WHEN range_min IS NULL OR range_max IS NULL OR least(range_min, range_max) < 0
                 OR greatest(range_min, range_max) > 9999999999 THEN 'bad_bound'
            WHEN range_min > range_max THEN 'inverted' ELSE 'loaded' END AS outcome
FROM listed_return_ranges
UNION ALL
SELECT return_id, 0, NULL, NULL, NULL, 'no_ranges' FROM card_returns WHERE coalesce(len(ranges), 0) = 0
