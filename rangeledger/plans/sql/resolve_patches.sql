SELECT call_id, return_id,
       r.bank AS old_bank, if(c.bank <> -1, c.bank, old_bank) AS new_bank,
       nullif(r.bank_account, '') AS old_bank_account,
       if(c.bank_account NOT IN ('', '?'), c.bank_account, old_bank_account) AS new_bank_account,
       nullif(r.person_account, '') AS old_person_account,
       if(c.person_account NOT IN ('', '?'), c.person_account, old_person_account) AS new_person_account,
       r.payment_type AS old_payment_type,
       if(c.payment_type NOT IN (-1, 0), c.payment_type, old_payment_type) AS new_payment_type,
       r.status AS old_status, if(c.status NOT IN (-1, 0), c.status, old_status) AS new_status,
       (old_bank, old_bank_account, old_person_account, old_payment_type, old_status)
           IS DISTINCT FROM (new_bank, new_bank_account, new_person_account, new_payment_type, new_status) AS changed
FROM distinct_calls c JOIN card_returns r USING (return_id)
WHERE kind = 'change'
