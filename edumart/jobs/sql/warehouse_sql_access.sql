WITH first_load AS ($warehouse_full_run), second_load AS (
    WITH $star_with_next_views
    FROM first_load WHERE layer = 'staging' AND table_name <> 'lesson_views'
    UNION ALL SELECT 'staging', 'lesson_views', count(*), NULL FROM lesson_views_next
    UNION ALL SELECT 'core', *, NULL FROM ($star_sizes)
    UNION ALL SELECT 'mart', * FROM ($mart_totals)
)
SELECT 'before' AS phase, * FROM first_load
UNION ALL SELECT 'loaded', * FROM second_load WHERE layer <> 'mart'
UNION ALL SELECT 'loaded', * FROM first_load WHERE layer = 'mart'
UNION ALL SELECT 'refreshed', * FROM second_load
