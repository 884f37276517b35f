SELECT position, (position - 1) // 1000 AS page, user_id, lesson_id, viewed_at
FROM (
    SELECT *, row_number() OVER (ORDER BY user_id NULLS LAST, lesson_id NULLS LAST, viewed_at NULLS LAST)
           AS position
    FROM lesson_views
)
