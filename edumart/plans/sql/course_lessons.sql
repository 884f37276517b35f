SELECT DISTINCT course_id, lesson_id FROM lessons WHERE course_id IS NOT NULL AND lesson_id IS NOT NULL
