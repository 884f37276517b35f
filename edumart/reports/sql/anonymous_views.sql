SELECT lesson_id, course_id, viewed_at FROM ($fact_lesson_views) WHERE user_id IS NULL
