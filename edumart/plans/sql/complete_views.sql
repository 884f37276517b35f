FROM lesson_views WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL AND viewed_at IS NOT NULL
