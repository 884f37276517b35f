SELECT *, (SELECT max(enrolled_at::DATE) FROM enrollments e
           WHERE e.user_id = v.user_id AND e.course_id = v.course_id
             AND enrolled_at::DATE <= viewed_at::DATE) AS enrolled_on,
       (SELECT CASE WHEN min(enrolled_at::DATE) <= viewed_at::DATE THEN 'enrolled'
                    WHEN count(enrolled_at) > 0 THEN 'before_enrollment' ELSE 'not_enrolled' END
        FROM enrollments e WHERE e.user_id = v.user_id AND e.course_id = v.course_id) AS status
FROM ($fact_lesson_views) v
WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
