SELECT user_id, last_view, (DATE '2025-09-01' - last_view::DATE)::INTEGER AS idle_days,
       count(DISTINCT course_id) AS courses_enrolled
FROM (
    SELECT user_id, max(viewed_at) AS last_view
    FROM lesson_views SEMI JOIN lessons USING (lesson_id) SEMI JOIN users USING (user_id)
    WHERE viewed_at < '2025-09-01' GROUP BY ALL
)
JOIN enrollments USING (user_id)
WHERE last_view < '2025-08-02'
GROUP BY ALL
