SELECT 'lesson_popularity_summary' AS mart, NULL::BIGINT AS user_id, course_id, lesson_id,
       total_views AS amount
FROM ($lesson_popularity)
UNION ALL
SELECT 'inactive_users_summary', user_id, NULL, NULL, enrollments_count FROM ($inactive_users)
UNION ALL
SELECT 'course_completion_rate', user_id, course_id, NULL, lessons_viewed FROM ($course_completion)
