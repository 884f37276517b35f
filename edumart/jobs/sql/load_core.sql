WITH $star_loaded_once,
filled (table_name, row_count, names, counts) AS (
    SELECT 'dim_user', count(*), ['user_id', 'name', 'age', 'email', 'registration_date'],
           [count(user_id), count(name), count(age), count(email), count(registration_date)] FROM dim_user
    UNION ALL
    SELECT 'dim_course', count(*), ['course_id', 'title', 'category'],
           [count(course_id), count(title), count(category)] FROM dim_course
    UNION ALL
    SELECT 'dim_lesson', count(*), ['lesson_id', 'course_id', 'title', 'duration_min'],
           [count(lesson_id), count(course_id), count(title), count(duration_min)] FROM dim_lesson
    UNION ALL
    SELECT 'fact_enrollments', count(*), ['user_id', 'course_id', 'enrolled_at'],
           [count(user_id), count(course_id), count(enrolled_at)] FROM fact_enrollments
    UNION ALL
    SELECT 'fact_lesson_views', count(*), ['user_id', 'lesson_id', 'course_id', 'viewed_at'],
           [count(user_id), count(lesson_id), count(course_id), count(viewed_at)] FROM fact_lesson_views
)
SELECT * EXCLUDE (ordinal) FROM ($column_profile)
