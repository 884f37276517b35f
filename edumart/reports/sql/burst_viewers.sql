SELECT user_id, max(n) AS peak_views, first(viewed_at ORDER BY n DESC, viewed_at) AS peak_at,
       count(*) AS burst_views
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(viewed_at) RANGE 299999999 PRECEDING) AS n
    FROM (SELECT DISTINCT * $complete_views)
)
WHERE n >= 20
GROUP BY user_id
