WITH viewers AS (SELECT lesson_id, count(DISTINCT user_id) AS unique_users FROM lesson_views GROUP BY ALL)
SELECT category, (row_number() OVER ranking)::INTEGER AS place, lesson_id, unique_users
FROM ($lesson_categories) JOIN viewers USING (lesson_id)
WHERE unique_users > 0
WINDOW ranking AS (PARTITION BY category ORDER BY unique_users DESC, lesson_id)
QUALIFY place <= 10
