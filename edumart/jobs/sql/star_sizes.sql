SELECT 'dim_user' AS table_name, count(*) AS row_count FROM dim_user
UNION ALL SELECT 'dim_course', count(*) FROM dim_course
UNION ALL SELECT 'dim_lesson', count(*) FROM dim_lesson
UNION ALL SELECT 'fact_enrollments', count(*) FROM fact_enrollments
UNION ALL SELECT 'fact_lesson_views', count(*) FROM fact_lesson_views
