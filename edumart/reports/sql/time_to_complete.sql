WITH durations AS (
    SELECT course_id, (max(first_view)::DATE - enrolled_at::DATE)::INTEGER AS days
    FROM ($first_enrollments)
    JOIN ($course_lessons) USING (course_id)
    LEFT JOIN (SELECT user_id, lesson_id, min(viewed_at) AS first_view FROM lesson_views GROUP BY ALL)
        USING (user_id, lesson_id)
    GROUP BY user_id, course_id, enrolled_at
    HAVING count(first_view) = count(*)
)
SELECT course_id, count(*) AS finishers, list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_days
FROM durations
GROUP BY course_id
