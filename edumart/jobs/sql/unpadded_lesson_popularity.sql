WITH $star_loaded_once
SELECT lesson_id, lesson_title, course_id, course_title, count(viewed_lesson_id) AS total_views,
       count(DISTINCT user_id) AS unique_users, min(viewed_at) AS first_view, max(viewed_at) AS last_view
FROM ($lesson_view_combinations)
GROUP BY ALL
