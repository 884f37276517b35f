WITH $star_with_next_views
$inactive_users
