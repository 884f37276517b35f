WITH fact AS ($fact_lesson_views), top AS (
    SELECT user_id, first(course_id ORDER BY n DESC, course_id) AS top_course_id
    FROM (SELECT user_id, course_id, count(*) AS n FROM fact WHERE course_id IS NOT NULL GROUP BY ALL)
    GROUP BY user_id
), accounts AS (
    SELECT user_id, count(DISTINCT course_id) AS courses_enrolled
    FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL) LEFT JOIN enrollments USING (user_id)
    GROUP BY user_id
)
SELECT user_id, courses_enrolled, count(lesson_id) AS views, count(DISTINCT lesson_id) AS lessons_viewed,
       count(DISTINCT viewed_at::DATE) AS active_days, max(viewed_at) AS last_view, top_course_id
FROM accounts LEFT JOIN top USING (user_id) LEFT JOIN fact USING (user_id)
GROUP BY ALL
