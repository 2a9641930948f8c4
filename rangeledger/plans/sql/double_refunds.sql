WITH contested AS (
    SELECT serial, count(DISTINCT return_id) AS claims, min(return_id) AS lowest
    FROM returned_serials WHERE status <> 400 GROUP BY serial HAVING claims > 1
)
SELECT min(serial) AS run_min, max(serial) AS run_max, count(*) AS size, claims, min(lowest) AS first_return_id
FROM (SELECT *, serial - row_number() OVER (PARTITION BY claims ORDER BY serial) AS run FROM contested)
GROUP BY claims, run
