SELECT ['category_month', 'category', 'month', 'total'][grouping(category, view_month) + 1] AS grain,
       category, view_month, count(*) AS views, count(DISTINCT user_id) AS unique_users,
       sum(coalesce(round(duration_min), 0))::BIGINT AS lesson_minutes
FROM (SELECT *, date_trunc('month', viewed_at)::DATE AS view_month FROM lesson_views)
JOIN lessons USING (lesson_id)
JOIN courses USING (course_id)
GROUP BY CUBE (category, view_month)
HAVING count(*) > 0
