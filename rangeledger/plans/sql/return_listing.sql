SELECT return_id, status, s.name AS status_name, coalesce(nullif(display_name, ''), '?') AS creator,
       strftime(first_date AT TIME ZONE 'UTC', '%Y-%m-%d  %H:%M') AS created, amount,
       nullif(surname, '') AS surname, nullif(first_name, '') AS first_name, nullif(patronymic, '') AS patronymic,
       nullif(passport, '') AS passport, nullif(address, '') AS address, nullif(phone, '') AS phone,
       bank, b.tag AS bank_code, b.name AS bank_name, nullif(bank_account, '') AS bank_account,
       nullif(person_account, '') AS person_account, payment_type, p.name AS payment_name
FROM card_returns
JOIN return_totals USING (return_id)
JOIN history_ends USING (return_id)
JOIN staff ON user_id = first_user_id
LEFT JOIN visitors USING (visitor_id)
LEFT JOIN code_names s ON s.kind = 'STATUS' AND s.code = status
LEFT JOIN code_names b ON b.kind = 'BANK' AND b.code = bank
LEFT JOIN code_names p ON p.kind = 'PAYMENT' AND p.code = payment_type
