SELECT course_id, max(viewed_at) AS last_view FROM ($fact_lesson_views) GROUP BY course_id
