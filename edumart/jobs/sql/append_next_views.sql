SELECT user_id, lesson_id, course_id, viewed_at
FROM (FROM lesson_views UNION ALL FROM lesson_views_next) JOIN lessons USING (lesson_id)
