SELECT user_id, h.lesson_id, course_id, viewed_at, if(n.lesson_id IS NULL, 'waiting', 'recovered') AS status
FROM (FROM lesson_views ANTI JOIN lessons USING (lesson_id)) h
LEFT JOIN lessons_next n ON n.lesson_id = h.lesson_id
