SELECT course_id, user_id, enrolled_at, title, category
FROM ($fact_enrollments) JOIN courses USING (course_id)
