SELECT activation_id, card_id, q.return_id, if(call_id IS NULL, q.result_code, r.result_code) AS result_code,
       if(call_id IS NULL, q.result_message, r.result_message) AS result_message, call_id IS NOT NULL AS updated
FROM queue_rows q
LEFT JOIN (SELECT DISTINCT ON (card_id) * FROM distinct_calls WHERE kind = 'result' ORDER BY turn DESC) r USING (card_id)
