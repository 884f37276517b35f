SELECT user_id, lesson_id, course_id, viewed_at FROM lesson_views JOIN lessons USING (lesson_id)
