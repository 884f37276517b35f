SELECT DISTINCT lesson_id, category
FROM lessons JOIN courses USING (course_id)
WHERE lesson_id IS NOT NULL AND category IS NOT NULL
