SELECT return_id, count(*) AS activated, card_count AS total, activated = total AS complete, activated > total AS excess
FROM activation_cards JOIN return_totals USING (return_id)
WHERE result_code = '0' AND range_count > 0
GROUP BY return_id, card_count
