WITH $star_loaded_once
$lesson_popularity
