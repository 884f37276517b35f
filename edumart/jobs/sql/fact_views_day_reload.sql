SELECT viewed_at::DATE AS view_date, course_id, count(*) AS views, count(DISTINCT user_id) AS unique_users
FROM (
    FROM ($fact_lesson_views) WHERE (viewed_at::DATE BETWEEN '2025-08-01' AND '2025-08-31') IS NOT TRUE
    UNION ALL
    FROM ($rebuild_core) WHERE viewed_at::DATE BETWEEN '2025-08-01' AND '2025-08-31'
)
GROUP BY ALL
