SELECT * FROM history_ends WHERE first_user_id NOT IN (SELECT user_id FROM staff WHERE developer)
