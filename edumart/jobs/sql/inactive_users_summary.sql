WITH $star_loaded_once
$inactive_users
