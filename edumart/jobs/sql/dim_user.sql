SELECT user_id, name, age, email, registration_date FROM users
