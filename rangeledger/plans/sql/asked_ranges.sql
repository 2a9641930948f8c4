-- The range that each check call asks about.
SELECT *,
       (low IS NULL AND coalesce(trim(icc_min, ' '), '') <> '')
           OR (high IS NULL AND coalesce(trim(icc_max, ' '), '') <> '') AS unreadable,
       CASE WHEN unreadable THEN NULL WHEN high IS NULL OR high = 0 THEN low ELSE high END AS range_max,
       CASE WHEN unreadable THEN NULL WHEN low IS NULL THEN range_max ELSE low END AS range_min,
       range_max - range_min + 1 AS size
FROM distinct_calls
WHERE kind = 'check'
