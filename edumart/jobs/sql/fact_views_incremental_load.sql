SELECT *, 1 AS load_number FROM ($fact_lesson_views)
UNION ALL
SELECT user_id, lesson_id, course_id, viewed_at, 2
FROM (FROM lesson_views_next EXCEPT FROM lesson_views) JOIN lessons USING (lesson_id)
