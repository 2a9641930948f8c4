WITH changes AS (
    SELECT n.card_id, n.user_id, o.status AS old_status, n.status AS new_status,
           (n.start_date AT TIME ZONE 'UTC')::DATE AS day,
           count(n.start_date) OVER (PARTITION BY n.user_id, o.status, n.status, day) AS that_day
    FROM card_history n JOIN card_history o ON o.card_id = n.card_id AND o.version = n.version::BIGINT - 1
    WHERE o.status <> n.status
)
SELECT user_id, nullif(login, '') AS login, old_status, new_status, count(*) AS change_count,
       count(DISTINCT card_id) AS card_count, first(day ORDER BY that_day DESC, day) AS peak_day,
       max(that_day) AS peak_count
FROM changes LEFT JOIN staff USING (user_id)
GROUP BY ALL
