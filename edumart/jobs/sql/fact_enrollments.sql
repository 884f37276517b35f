SELECT user_id, course_id, enrolled_at::DATE AS enrolled_at FROM enrollments
