WITH keyed (owner, id, contents) AS (
    SELECT 'users', [user_id], to_json(t) FROM users t
    UNION ALL SELECT 'courses', [course_id], to_json(t) FROM courses t
    UNION ALL SELECT 'lessons', [lesson_id], to_json(t) FROM lessons t
    UNION ALL SELECT 'enrollments', [user_id, course_id], to_json(t) FROM enrollments t
    UNION ALL SELECT 'lesson_views', [user_id, lesson_id, epoch_us(viewed_at)], to_json(t) FROM lesson_views t
), per_key AS (
    SELECT owner, list_count(id) < len(id) AS has_null, count(*) AS n, count(DISTINCT contents) AS variants
    FROM keyed GROUP BY owner, id
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       coalesce(sum(n - variants), 0)::BIGINT AS repeated_rows,
       count(*) FILTER (NOT has_null AND variants > 1) AS conflicting_keys,
       null_key_rows + repeated_rows + conflicting_keys = 0 AS passed
FROM (VALUES ('users'), ('courses'), ('lessons'), ('enrollments'), ('lesson_views')) t (table_name)
LEFT JOIN per_key ON owner = table_name
GROUP BY table_name
