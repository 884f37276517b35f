SELECT *, $completion_rate AS completion_rate
FROM (
    SELECT u.user_id, u.name AS user_name, c.course_id, c.title AS course_title, c.lessons_in_course,
           len(list_distinct(flatten(list(e.viewed)))) AS lessons_viewed
    FROM (
        SELECT *, (SELECT list(lesson_id) FROM fact_lesson_views v
                   WHERE v.user_id = f.user_id AND v.course_id = f.course_id) AS viewed
        FROM (SELECT DISTINCT user_id, course_id FROM fact_enrollments) f
    ) e
    JOIN (
        SELECT *, (SELECT count(*) FROM dim_lesson l WHERE l.course_id = d.course_id) AS lessons_in_course
        FROM dim_course d
    ) c ON c.course_id = e.course_id AND c.lessons_in_course > 0
    LEFT JOIN dim_user u ON u.user_id = e.user_id
    GROUP BY ALL
)
