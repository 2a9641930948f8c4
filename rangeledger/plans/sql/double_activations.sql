SELECT card_id, count(DISTINCT return_id) AS return_count, count(DISTINCT msisdn) AS phone_count,
       first(return_id ORDER BY activation_id) AS first_return_id,
       last(return_id ORDER BY activation_id) AS last_return_id
FROM activation_cards
WHERE result_code = '0'
GROUP BY card_id
HAVING return_count > 1 OR phone_count > 1
