SELECT * FROM users
UNION ALL BY NAME
SELECT email, name, user_id
FROM user_updates ANTI JOIN users USING (user_id)
WHERE user_id IS NOT NULL AND deleted IS NOT TRUE
