SELECT user_id, min(viewed_at) AS first_view FROM ($fact_lesson_views) GROUP BY user_id
