-- The first and the last history row of each return.
SELECT e.return_id,
       f.user_id AS first_user_id, f.status AS first_status, f.history_date AS first_date,
       l.user_id AS last_user_id, l.status AS last_status, l.history_date AS last_date
FROM (SELECT return_id, min(history_id) AS first_id, max(history_id) AS last_id FROM return_history GROUP BY ALL) e
JOIN return_history f ON f.history_id = first_id
JOIN return_history l ON l.history_id = last_id
