SELECT l.lesson_id, count(v.lesson_id) AS total_views, count(DISTINCT user_id) AS unique_users,
       min(viewed_at) AS first_view, max(viewed_at) AS last_view
FROM (SELECT DISTINCT lesson_id FROM lessons WHERE lesson_id IS NOT NULL) l
LEFT JOIN lesson_views v ON v.lesson_id = l.lesson_id
GROUP BY ALL
