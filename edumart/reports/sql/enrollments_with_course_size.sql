SELECT course_id, user_id, enrolled_at, lessons_in_course
FROM ($fact_enrollments) JOIN ($lessons_per_course) USING (course_id)
