SELECT row_number() OVER (ORDER BY user_id NULLS LAST, course_id NULLS LAST, enrolled_at NULLS LAST)
           AS position, *
FROM ($fact_enrollments)
