WITH screened AS (
    SELECT nullif(upper(trim(login, ' ')), '') AS login, call_ts, suspect,
           call_id IN (SELECT call_id FROM warehouse_alerts) AS stocked
    FROM checkable_ranges JOIN approx_fraud_screen USING (call_id)
)
SELECT login, time_bucket(INTERVAL 1 HOUR, call_ts, 'UTC') AS hour_start, count(*) AS checks,
       count(*) FILTER (stocked) AS stock_hits, count(*) FILTER (suspect) AS fraud_hits,
       min(call_ts) FILTER (stocked OR suspect) AS first_hit_at
FROM screened
GROUP BY login, hour_start
HAVING first_hit_at IS NOT NULL
