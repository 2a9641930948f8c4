SELECT return_id, msisdn, result_code, result_message, min(start_date) AS first_start, count(*) AS card_count
FROM queue_rows
GROUP BY ALL
