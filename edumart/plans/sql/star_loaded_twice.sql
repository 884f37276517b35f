dim_user AS (($dim_user) UNION ALL ($dim_user)),
dim_course AS (($dim_course) UNION ALL ($dim_course)),
dim_lesson AS (($dim_lesson) UNION ALL ($dim_lesson)),
fact_enrollments AS (($fact_enrollments) UNION ALL ($fact_enrollments)),
fact_lesson_views AS (
    ($fact_lesson_views)
    UNION ALL
    SELECT user_id, lesson_id, course_id, viewed_at FROM lesson_views JOIN dim_lesson USING (lesson_id)
)
