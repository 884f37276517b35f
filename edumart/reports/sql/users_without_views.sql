SELECT * FROM users ANTI JOIN ($fact_lesson_views) USING (user_id)
