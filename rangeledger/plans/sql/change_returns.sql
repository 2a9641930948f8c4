WITH judged AS (
    SELECT c.call_id, c.return_id, p.old_status, p.new_status,
           CASE WHEN p.old_status IS NULL THEN 30991
                WHEN c.status = p.old_status AND new_bank = old_bank AND new_bank_account = old_bank_account
                     AND coalesce(new_person_account, '?') = coalesce(old_person_account, '?')
                     AND new_payment_type = old_payment_type THEN 30001
                WHEN p.old_status = 400 AND p.new_status = 400 THEN 30021
                WHEN p.old_status = p.new_status AND p.old_status <> 100 THEN 30022
                WHEN new_payment_type = 2 AND p.new_status = 200 THEN 30002
                WHEN new_payment_type = 1 AND new_bank = 0 THEN 30003
                WHEN new_payment_type = 1 AND length(new_bank_account) <> 23 THEN 30032
                WHEN p.old_status = p.new_status THEN 0
                WHEN e.old_status IS NULL
                     AND NOT (has_it AND p.old_status IN (300, 400) AND p.new_status IN (100, 200)) THEN 30004
                WHEN [p.old_status, p.new_status] IN ([100, 150], [150, 100]) AND NOT has_security THEN 30034
                WHEN p.new_status = 200 AND NOT has_finance THEN 30035
                WHEN p.new_status = 300 AND NOT has_sales AND NOT has_finance THEN 30036
                WHEN p.old_status = 300 AND NOT has_sales THEN 30037
                WHEN p.old_status = 400 AND reopening.code <> 0 THEN 30011
                WHEN p.new_status = 300 AND write_off.code <> 0 THEN 30051
                WHEN p.old_status = 300 AND restoring.code <> 0 THEN 30052
                ELSE 0 END AS code
    FROM distinct_calls c
    JOIN role_flags USING (call_id)
    LEFT JOIN resolve_patches p USING (call_id)
    LEFT JOIN workflow_edges e ON e.old_status = p.old_status AND e.new_status = p.new_status
    LEFT JOIN reopen_conflicts reopening ON reopening.return_id = c.return_id
    LEFT JOIN write_off_cards write_off ON write_off.return_id = c.return_id
    LEFT JOIN restore_cards restoring ON restoring.return_id = c.return_id
    WHERE kind = 'change'
)
SELECT call_id, return_id, code, if(code = 0, new_status, old_status) AS status FROM judged
