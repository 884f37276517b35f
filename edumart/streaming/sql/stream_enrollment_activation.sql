SELECT e.user_id, e.course_id, enrolled_at, min(viewed_at) AS first_view, count(viewed_at) > 0 AS activated
FROM ($complete_enrollments) e
LEFT JOIN ($fact_lesson_views) v
    ON v.user_id = e.user_id AND v.course_id = e.course_id
    AND viewed_at BETWEEN enrolled_at AND enrolled_at + INTERVAL 24 HOURS
GROUP BY ALL
