SELECT course_id, date_trunc('hour', viewed_at) AS hour_start, count(*) AS views,
       count(DISTINCT user_id) AS unique_users
FROM lesson_views JOIN ($course_lessons) USING (lesson_id)
WHERE viewed_at IS NOT NULL
GROUP BY ALL
