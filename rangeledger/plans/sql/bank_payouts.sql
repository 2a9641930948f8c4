SELECT bank, trim(bank_account, ' ') AS bank_account, tag AS bank_code, name AS bank_name,
       count(*) AS return_count, min(return_id) AS first_return_id, sum(amount)::BIGINT AS amount
FROM card_returns r
JOIN return_totals t USING (return_id)
JOIN code_names ON kind = 'BANK' AND code = bank
WHERE status = 200 AND payment_type = 1 AND bank <> 0 AND length(trim(r.bank_account, ' ')) = 23 AND t.amount > 0
GROUP BY ALL
