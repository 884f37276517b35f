WITH $star_loaded_once
SELECT DISTINCT 'staging' AS layer, table_name, row_count, NULL::BIGINT AS amount_sum FROM ($load_staging)
UNION ALL SELECT 'core', *, NULL FROM ($star_sizes)
UNION ALL SELECT 'mart', * FROM ($mart_totals)
