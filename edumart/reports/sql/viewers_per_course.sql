SELECT course_id, count(DISTINCT user_id) AS unique_users FROM ($fact_lesson_views) GROUP BY course_id
