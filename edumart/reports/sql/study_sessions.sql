WITH marked AS (
    SELECT *, (viewed_at <= lag(viewed_at) OVER own + INTERVAL 30 MINUTES) IS NOT TRUE AS opens
    FROM lesson_views
    WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY viewed_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY viewed_at) AS session_number
    FROM marked
)
SELECT user_id, session_number, min(viewed_at) AS session_start, max(viewed_at) AS session_end,
       count(*) AS views, count(DISTINCT lesson_id) AS lessons_viewed
FROM numbered
GROUP BY ALL
