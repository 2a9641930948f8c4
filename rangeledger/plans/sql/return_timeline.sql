SELECT history_id, return_id, (row_number() OVER (PARTITION BY return_id ORDER BY history_id))::INT AS step,
       strftime(history_date AT TIME ZONE 'UTC', '%Y-%m-%d  %H:%M') AS changed,
       coalesce(nullif(display_name, ''), '?') AS user_name, h.status, s.name AS status_name, b.name AS bank_name,
       nullif(h.bank_account, '') AS bank_account, concat(surname, ' ', first_name, ' ', patronymic) AS visitor_name,
       amount
FROM return_history h
JOIN card_returns USING (return_id)
JOIN visitors USING (visitor_id)
JOIN (SELECT return_id, sum(size * denomination)::BIGINT AS amount FROM proper_return_ranges GROUP BY ALL)
     USING (return_id)
JOIN code_names s ON s.kind = 'STATUS' AND s.code = h.status
JOIN code_names b ON b.kind = 'BANK' AND b.code = h.bank
LEFT JOIN staff USING (user_id)
