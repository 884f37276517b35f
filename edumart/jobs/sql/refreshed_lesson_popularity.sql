WITH $star_with_next_views
$lesson_popularity
