SELECT return_id, first_user_id, nullif(display_name, '') AS creator,
       first_status, f.name AS first_status_name, first_date,
       last_user_id, last_status, l.name AS last_status_name, last_date,
       range_min, range_max, denomination,
       (sum(denomination) OVER (PARTITION BY return_id))::BIGINT AS return_amount,
       count(*) OVER (PARTITION BY return_id) AS return_card_count, serial
FROM returned_serials
JOIN first_and_last_status USING (return_id)
JOIN staff ON user_id = first_user_id
JOIN code_names f ON f.kind = 'STATUS' AND f.code = first_status
JOIN code_names l ON l.kind = 'STATUS' AND l.code = last_status
