SELECT 1 AS load_number, * FROM (WITH $star_loaded_once $sizes_after_load)
UNION ALL
SELECT 2, * FROM (WITH $star_loaded_twice $sizes_after_load)
