SELECT from_lesson_id, lesson_id AS to_lesson_id, count(*) AS moves, count(DISTINCT user_id) AS unique_users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_lesson_id) AS share
FROM (
    SELECT *, lag(lesson_id) OVER (PARTITION BY user_id ORDER BY viewed_at, lesson_id) AS from_lesson_id
    FROM (SELECT DISTINCT * $complete_views)
)
WHERE from_lesson_id IS NOT NULL
GROUP BY from_lesson_id, lesson_id
