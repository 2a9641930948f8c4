WITH edits AS (
    SELECT *, lag(status) OVER steps AS old_status,
           concat_ws(',',
               if(bank IS DISTINCT FROM lag(bank) OVER steps, 'bank', NULL),
               if(bank_account IS DISTINCT FROM lag(bank_account) OVER steps, 'bank_account', NULL),
               if(person_account IS DISTINCT FROM lag(person_account) OVER steps, 'person_account', NULL),
               if(payment_type IS DISTINCT FROM lag(payment_type) OVER steps, 'payment_type', NULL)) AS edited
    FROM (SELECT * REPLACE (nullif(bank_account, '') AS bank_account, nullif(person_account, '') AS person_account)
          FROM return_history)
    WINDOW steps AS (PARTITION BY return_id ORDER BY history_id)
)
SELECT history_id, return_id, user_id, old_status, status AS new_status, edited,
       CASE WHEN status = old_status AND status = 400 THEN 30021
            WHEN status = old_status AND status <> 100 THEN 30022
            WHEN payment_type = 2 AND status = 200 THEN 30002
            WHEN payment_type = 1 AND bank = 0 THEN 30003
            WHEN payment_type = 1 AND length(bank_account) <> 23 THEN 30032
            ELSE 0 END AS code
FROM edits
WHERE old_status IS NOT NULL AND edited <> ''
