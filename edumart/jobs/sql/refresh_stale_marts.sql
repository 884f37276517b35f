WITH dim_user AS ($dim_user_upsert),
dim_course AS ($dim_course),
dim_lesson AS ($dim_lesson),
fact_enrollments AS ($fact_enrollments),
fact_lesson_views AS ($fact_lesson_views)
SELECT *, mart <> 'lesson_popularity_summary' AS refreshed FROM ($mart_totals)
