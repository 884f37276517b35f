SELECT user_id, course_id, min(lesson_id) AS next_lesson_id, count(*) AS lessons_left,
       sum(minutes)::BIGINT AS minutes_left
FROM (SELECT DISTINCT user_id, course_id FROM enrollments WHERE user_id IS NOT NULL)
JOIN (
    SELECT course_id, lesson_id, greatest(coalesce(round(max(duration_min)), 0), 0) AS minutes
    FROM lessons WHERE lesson_id IS NOT NULL GROUP BY ALL
) USING (course_id)
ANTI JOIN lesson_views USING (user_id, lesson_id)
GROUP BY ALL
