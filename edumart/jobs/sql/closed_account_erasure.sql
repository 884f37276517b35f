WITH closed AS (SELECT user_id AS closed_id FROM ($latest_changes) WHERE deleted),
personal AS (
    SELECT 'dim_user' AS owner, user_id FROM users
    UNION ALL SELECT 'fact_enrollments', user_id FROM enrollments
    UNION ALL SELECT 'fact_lesson_views', user_id FROM ($fact_lesson_views)
)
SELECT table_name, count(owner) AS rows_before, count(closed_id) AS rows_removed,
       count(owner) - count(closed_id) AS rows_after, count(DISTINCT closed_id) AS users_removed
FROM (VALUES ('dim_user'), ('fact_enrollments'), ('fact_lesson_views')) t (table_name)
LEFT JOIN personal ON owner = table_name
LEFT JOIN closed ON closed_id = user_id
GROUP BY table_name
