WITH monthly AS (
    SELECT course_id, date_trunc('month', enrolled_at)::DATE AS enrollment_month, count(*) AS new_users
    FROM ($first_enrollments) GROUP BY ALL
)
SELECT m.*, (sum(m.new_users) OVER (PARTITION BY m.course_id ORDER BY m.enrollment_month))::BIGINT
           AS total_users,
       m.new_users - coalesce(p.new_users, 0) AS monthly_change
FROM monthly m
LEFT JOIN monthly p
    ON p.course_id = m.course_id AND p.enrollment_month = m.enrollment_month - INTERVAL 1 MONTH
