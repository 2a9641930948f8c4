SELECT return_id, visitor_id, status, first_date AS created_at, user_id, name AS region
FROM card_returns
JOIN history_ends USING (return_id)
JOIN staff ON user_id = first_user_id
LEFT JOIN code_names ON kind = 'BRANCH' AND code = branch
