WITH calendar AS (
    SELECT unnest(generate_series(first_day, greatest(last_day, DATE '2025-08-31'), INTERVAL 1 DAY))::DATE AS view_date
    FROM (SELECT min(viewed_at)::DATE AS first_day, max(viewed_at)::DATE AS last_day FROM lesson_views)
), daily AS (
    SELECT view_date, count(viewed_at) AS views
    FROM calendar LEFT JOIN lesson_views ON viewed_at::DATE = view_date
    GROUP BY view_date
)
SELECT view_date, views, if(count(*) OVER earlier = 4, median(views) OVER earlier, NULL) AS usual_views,
       CASE WHEN usual_views IS NULL OR usual_views < 10 THEN 'unknown'
            WHEN 1.5 * views <= usual_views THEN 'low'
            WHEN views >= 1.5 * usual_views THEN 'high'
            ELSE 'usual' END AS verdict
FROM daily
WINDOW earlier AS (
    PARTITION BY weekday(view_date) ORDER BY view_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
)
