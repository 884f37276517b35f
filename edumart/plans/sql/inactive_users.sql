SELECT u.user_id, name AS user_name, email, age, registration_date, count(*) AS enrollments_count
FROM dim_user u
JOIN fact_enrollments e ON e.user_id = u.user_id
WHERE NOT EXISTS (FROM fact_lesson_views v WHERE v.user_id = u.user_id)
GROUP BY ALL
