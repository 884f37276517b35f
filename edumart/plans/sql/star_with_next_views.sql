$star_but_views,
fact_lesson_views AS ($append_next_views)
