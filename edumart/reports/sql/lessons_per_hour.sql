SELECT lesson_id, duration_min, 60 / nullif(duration_min, 0) AS per_hour FROM ($dim_lesson)
