WITH changed AS (
    SELECT return_id, bank, nullif(bank_account, '') AS bank_account, nullif(person_account, '') AS person_account,
           status, payment_type
    FROM card_returns
    EXCEPT
    SELECT return_id, bank, bank_account, person_account, status, payment_type FROM stream_return_state
)
SELECT return_id,
       (SELECT greatest(max(history_id), 0) FROM return_history) + row_number() OVER (ORDER BY return_id) AS history_id,
       TIMESTAMPTZ '2024-06-30 18:00:00+00' AS history_date,
       (SELECT if(count(*) = 1, min(user_id), -1) FROM staff WHERE upper(login) = 'BULK_LOADER') AS user_id,
       * EXCLUDE (return_id)
FROM changed
