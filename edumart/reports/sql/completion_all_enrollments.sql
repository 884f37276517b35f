SELECT *, $completion_rate AS completion_rate
FROM (
    SELECT e.user_id, e.course_id, count(l.lesson_id) AS lessons_in_course,
           count(v.lesson_id) AS lessons_viewed
    FROM (SELECT DISTINCT user_id, course_id FROM enrollments) e
    LEFT JOIN ($course_lessons) l ON l.course_id = e.course_id
    LEFT JOIN (SELECT DISTINCT user_id, lesson_id FROM lesson_views) v
        ON v.user_id = e.user_id AND v.lesson_id = l.lesson_id
    WHERE e.user_id IS NOT NULL AND e.course_id IS NOT NULL
    GROUP BY ALL
)
