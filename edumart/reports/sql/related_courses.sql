WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS audience
    FROM (SELECT DISTINCT user_id, course_id FROM enrollments WHERE user_id IS NOT NULL)
), pairs AS (
    SELECT a.course_id, b.course_id AS related_course_id, count(*) AS shared_users,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM taken a JOIN taken b ON a.user_id = b.user_id AND a.course_id <> b.course_id
    GROUP BY a.course_id, b.course_id, a.audience, b.audience
    HAVING count(*) >= 2
)
SELECT course_id,
       (row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_course_id))::INTEGER
           AS place,
       related_course_id, shared_users, similarity
FROM pairs
QUALIFY place <= 5
