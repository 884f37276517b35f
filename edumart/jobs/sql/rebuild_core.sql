SELECT user_id, lesson_id, course_id, viewed_at FROM lesson_views JOIN lessons_next USING (lesson_id)
