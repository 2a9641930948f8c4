WITH credits AS (
    SELECT * FROM activation_cards WHERE result_code = '0'
    QUALIFY activation_id = max(activation_id) OVER (PARTITION BY card_id)
), priced AS (
    SELECT *,
           (SELECT first(denomination ORDER BY position) FROM proper_return_ranges r
            WHERE r.return_id = c.return_id AND c.serial BETWEEN range_min AND range_max) AS worth,
           (SELECT CASE WHEN count(*) = 1 THEN min(subscription_id) END FROM subscriptions s
            WHERE s.msisdn = c.msisdn AND c.start_date BETWEEN stime AND etime - INTERVAL 1 SECOND) AS subscription_id
    FROM credits c
)
SELECT date_trunc('month', start_date AT TIME ZONE 'UTC')::DATE AS month, msisdn, subscription_id,
       count(*) AS card_count, count(*) - count(worth) AS unpriced, count(DISTINCT return_id) AS return_count,
       coalesce(sum(worth), 0)::BIGINT AS amount
FROM priced
GROUP BY ALL
