SELECT table_name, entity_id, column_name, count(DISTINCT [cell]) AS value_count, count(*) AS row_count
FROM (
    SELECT 'users', user_id, unnest(['name', 'age', 'email', 'registration_date']),
           unnest([name, age::TEXT, email, registration_date::TEXT]) FROM users
    UNION ALL
    SELECT 'courses', course_id, unnest(['title', 'category']), unnest([title, category]) FROM courses
    UNION ALL
    SELECT 'lessons', lesson_id, unnest(['course_id', 'title', 'duration_min']),
           unnest([course_id::TEXT, title, duration_min::TEXT]) FROM lessons
) t (table_name, entity_id, column_name, cell)
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
