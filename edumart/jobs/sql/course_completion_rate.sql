WITH $star_loaded_once
$course_completion
