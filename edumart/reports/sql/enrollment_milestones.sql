WITH first_views AS (
    SELECT user_id, lesson_id, min(viewed_at)::DATE AS day FROM lesson_views GROUP BY ALL
), lesson_days AS (
    SELECT user_id, course_id, enrolled_at::DATE AS enrolled_on, list(day ORDER BY day NULLS LAST) AS days
    FROM ($first_enrollments)
    JOIN ($course_lessons) USING (course_id)
    LEFT JOIN first_views USING (user_id, lesson_id)
    GROUP BY ALL
)
SELECT user_id, course_id, enrolled_on,
       days[1] AS started_on, days[(len(days) + 1) // 2] AS halfway_on, days[-1] AS finished_on
FROM lesson_days
