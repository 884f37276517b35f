SELECT *, NULL::BIGINT AS amount_sum FROM ($star_sizes)
UNION ALL
SELECT 'lesson_popularity_summary', count(*), coalesce(sum(total_views), 0)::BIGINT
FROM ($lesson_popularity)
UNION ALL
SELECT 'inactive_users_summary', count(*), coalesce(sum(enrollments_count), 0)::BIGINT
FROM ($inactive_users)
UNION ALL
SELECT 'course_completion_rate', count(*), coalesce(sum(lessons_in_course), 0)::BIGINT
FROM ($course_completion)
