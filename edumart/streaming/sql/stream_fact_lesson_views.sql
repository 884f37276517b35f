$fact_lesson_views
