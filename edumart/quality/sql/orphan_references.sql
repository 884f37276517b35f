SELECT *, count(*) AS row_count
FROM (
    SELECT 'lessons', 'course_id', course_id FROM lessons ANTI JOIN courses USING (course_id)
    UNION ALL
    SELECT 'enrollments', 'course_id', course_id FROM enrollments ANTI JOIN courses USING (course_id)
    UNION ALL
    SELECT 'enrollments', 'user_id', user_id FROM enrollments ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'lesson_views', 'user_id', user_id FROM lesson_views ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'lesson_views', 'lesson_id', lesson_id FROM lesson_views ANTI JOIN lessons USING (lesson_id)
) t (table_name, column_name, missing_id)
GROUP BY ALL
