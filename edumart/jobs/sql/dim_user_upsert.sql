WITH winners AS ($latest_changes)
SELECT * FROM users ANTI JOIN winners USING (user_id)
UNION ALL
SELECT user_id, name, age, email, registration_date FROM winners WHERE deleted IS NOT TRUE
