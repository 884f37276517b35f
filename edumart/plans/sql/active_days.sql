SELECT DISTINCT user_id, viewed_at::DATE AS day
FROM lesson_views
WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
