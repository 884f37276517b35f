$star_but_views,
fact_lesson_views AS ($fact_lesson_views)
