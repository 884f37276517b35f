SELECT user_id, course_id, lesson_id, nullif(count(lesson_id), 0) AS views
FROM (SELECT DISTINCT user_id, course_id FROM enrollments)
LEFT JOIN ($fact_lesson_views) USING (user_id, course_id)
GROUP BY ALL
