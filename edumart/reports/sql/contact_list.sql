SELECT email, name AS user_name, user_id FROM users
