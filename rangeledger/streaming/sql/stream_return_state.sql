SELECT DISTINCT ON (return_id) return_id, status, bank, nullif(bank_account, '') AS bank_account,
       nullif(person_account, '') AS person_account, payment_type, history_id AS last_history_id,
       history_date AS changed_at, first_date AS created_at, first_user_id AS created_by,
       count(*) OVER (PARTITION BY return_id) AS change_count
FROM return_history JOIN history_ends USING (return_id)
ORDER BY history_id DESC
