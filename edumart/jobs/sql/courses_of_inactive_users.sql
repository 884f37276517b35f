WITH $star_loaded_once
SELECT user_id, user_name, course_id, course_title, lessons_in_course
FROM ($course_completion)
WHERE user_id IN (SELECT user_id FROM ($inactive_users))
