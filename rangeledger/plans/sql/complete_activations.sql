SELECT return_id, status AS old_status, 600 AS new_status, activated, count(DISTINCT activation_id) AS attempts,
       TIMESTAMPTZ '2024-06-30 18:00:00+00' AS history_date
FROM activation_progress JOIN card_returns USING (return_id) JOIN activation_cards USING (return_id)
WHERE complete
GROUP BY return_id, status, activated
HAVING bool_or(committed IS NULL
               AND start_date NOT BETWEEN TIMESTAMPTZ '2024-06-30 17:59:55+00' AND TIMESTAMPTZ '2024-06-30 18:00:05+00')
