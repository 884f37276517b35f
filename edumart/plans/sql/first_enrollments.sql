SELECT user_id, course_id, min(enrolled_at) AS enrolled_at FROM ($complete_enrollments) GROUP BY ALL
