SELECT user_id, course_id, enrolled_at, name AS user_name
FROM ($fact_enrollments) LEFT JOIN users USING (user_id)
