WITH filled (table_name, row_count, names, counts) AS (
    SELECT 'users', count(*), ['user_id', 'name', 'age', 'email', 'registration_date'],
           [count(user_id), count(name), count(age), count(email), count(registration_date)] FROM users
    UNION ALL
    SELECT 'courses', count(*), ['course_id', 'title', 'category'],
           [count(course_id), count(title), count(category)] FROM courses
    UNION ALL
    SELECT 'lessons', count(*), ['lesson_id', 'course_id', 'title', 'duration_min'],
           [count(lesson_id), count(course_id), count(title), count(duration_min)] FROM lessons
    UNION ALL
    SELECT 'enrollments', count(*), ['user_id', 'course_id', 'enrolled_at'],
           [count(user_id), count(course_id), count(enrolled_at)] FROM enrollments
    UNION ALL
    SELECT 'lesson_views', count(*), ['user_id', 'lesson_id', 'viewed_at'],
           [count(user_id), count(lesson_id), count(viewed_at)] FROM lesson_views
)
$column_profile
