WITH $star_loaded_once
$mart_rows
