WITH dim_user AS ($dim_user_upsert),
dim_course AS ($dim_course),
dim_lesson AS (FROM lessons_next),
fact_enrollments AS ($fact_enrollments),
fact_lesson_views AS (
    ($fact_lesson_views)
    UNION ALL
    SELECT user_id, lesson_id, course_id, viewed_at
    FROM (FROM lesson_views_next EXCEPT FROM lesson_views) JOIN lessons_next USING (lesson_id)
)
$mart_rows
