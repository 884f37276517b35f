$refreshed_lesson_popularity
