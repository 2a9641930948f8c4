SELECT DISTINCT ON (activation_id) activation_id, return_id, msisdn, user_id, start_date, committed, activated
FROM activation_cards
JOIN (SELECT activation_id, count(*) AS activated FROM activation_cards WHERE result_code = '0' GROUP BY ALL)
     USING (activation_id)
ORDER BY card_id
