WITH states AS (
    SELECT DISTINCT ON (month, card_id) month::DATE AS month, status
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) AS months(month)
    JOIN card_history ON (start_date AT TIME ZONE 'UTC') < month + INTERVAL 1 MONTH
    ORDER BY version DESC
)
SELECT month, status, count(*) AS card_count FROM states GROUP BY ALL
