WITH RECURSIVE steps AS (
    SELECT origin, course_id
    FROM (
        SELECT course_id, lag(course_id) OVER (PARTITION BY user_id ORDER BY enrolled_at, course_id) AS origin
        FROM ($first_enrollments)
    )
    GROUP BY ALL HAVING count(*) >= 3
), reached (course_id, hops, previous_course_id) USING KEY (course_id) AS (
    (SELECT course_id, 0, NULL::BIGINT FROM ($first_enrollments) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT s.course_id, min(hops) + 1, min(origin)
    FROM reached r JOIN steps s ON origin = r.course_id
    WHERE s.course_id NOT IN (SELECT course_id FROM recurring.reached)
    GROUP BY s.course_id
)
SELECT * FROM reached
