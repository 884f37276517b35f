SELECT viewed_at AS delivered, count(*) AS row_count, $view_time_from_text AS loaded
FROM lesson_views_text GROUP BY viewed_at
