SELECT * FROM lesson_views UNION SELECT * FROM lesson_views_next
