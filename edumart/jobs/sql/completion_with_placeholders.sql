WITH dim_lesson AS ($dim_lesson),
fact_enrollments AS ($fact_enrollments),
fact_lesson_views AS ($fact_lesson_views),
dim_user AS (
    FROM users UNION ALL BY NAME SELECT DISTINCT user_id FROM enrollments ANTI JOIN users USING (user_id)
), dim_course AS (
    FROM courses
    UNION ALL BY NAME SELECT DISTINCT course_id FROM enrollments ANTI JOIN courses USING (course_id)
)
$course_completion
