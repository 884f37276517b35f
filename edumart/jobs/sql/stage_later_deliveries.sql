WITH filled (table_name, row_count, names, counts) AS (
    SELECT 'user_updates', count(*),
           ['user_id', 'name', 'age', 'email', 'registration_date', 'updated_at', 'deleted'],
           [count(user_id), count(name), count(age), count(email), count(registration_date),
            count(updated_at), count(deleted)] FROM user_updates
    UNION ALL
    SELECT 'users_text', count(*), ['user_id', 'name', 'age', 'email', 'registration_date'],
           [count(user_id), count(name), count(age), count(email), count(registration_date)] FROM users_text
    UNION ALL
    SELECT 'lessons_next', count(*), ['lesson_id', 'course_id', 'title', 'duration_min'],
           [count(lesson_id), count(course_id), count(title), count(duration_min)] FROM lessons_next
    UNION ALL
    SELECT 'lesson_views_next', count(*), ['user_id', 'lesson_id', 'viewed_at'],
           [count(user_id), count(lesson_id), count(viewed_at)] FROM lesson_views_next
    UNION ALL
    SELECT 'lesson_views_text', count(*), ['user_id', 'lesson_id', 'viewed_at'],
           [count(user_id), count(lesson_id), count(viewed_at)] FROM lesson_views_text
)
$column_profile
