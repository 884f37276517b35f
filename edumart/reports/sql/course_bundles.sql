WITH RECURSIVE taken AS (
    SELECT DISTINCT user_id, course_id FROM enrollments WHERE user_id IS NOT NULL AND course_id IS NOT NULL
), held (user_id, ids) AS (
    SELECT user_id, [course_id] FROM taken
    UNION ALL
    SELECT user_id, list_append(ids, course_id) AS grown
    FROM held JOIN taken USING (user_id)
    WHERE course_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10
)
SELECT array_to_string(ids, ',') AS course_ids, len(ids)::INTEGER AS bundle_size, count(*) AS learners
FROM held
WHERE len(ids) >= 2
GROUP BY ids
