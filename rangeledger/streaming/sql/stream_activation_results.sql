SELECT return_id, count(*) FILTER (result_code = '0') AS activated,
       count(coalesce(result_code, result_message)) - activated AS failed,
       count(*) - activated - failed AS pending, coalesce(card_count, 0) AS total,
       activated > 0 AND activated = total AS complete
FROM apply_activation_results LEFT JOIN return_totals USING (return_id)
GROUP BY return_id, card_count
