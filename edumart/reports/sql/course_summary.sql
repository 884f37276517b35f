SELECT course_id, lesson_count, count(user_id) AS enrolled_users,
       count(*) FILTER (lessons_viewed > 0) AS started_users,
       count(*) FILTER (lessons_viewed > 0 AND lessons_viewed = lesson_count) AS completed_users,
       avg(lessons_viewed / nullif(lesson_count, 0)) AS mean_progress
FROM (
    SELECT course_id, count(DISTINCT lesson_id) AS lesson_count
    FROM courses LEFT JOIN lessons USING (course_id) WHERE course_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN ($completion_all_enrollments) USING (course_id)
GROUP BY ALL
