WITH facts AS (
    SELECT region, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, visitor_id, card_count, amount
    FROM return_creation JOIN return_totals USING (return_id) JOIN staff USING (user_id)
    WHERE status <> 400 AND developer IS NOT TRUE
)
SELECT (2 - grouping(region) - grouping(month))::INT AS level, region, month, count(*) AS return_count,
       count(DISTINCT visitor_id) AS visitor_count, coalesce(sum(card_count), 0)::BIGINT AS card_count,
       coalesce(sum(amount), 0)::BIGINT AS amount
FROM facts
GROUP BY ROLLUP (region, month)
