SELECT 'stale' AS phase, * FROM (WITH $star_loaded_once $mart_totals)
UNION ALL
SELECT 'refreshed', * FROM (WITH $star_with_next_views $mart_totals)
