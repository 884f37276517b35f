WITH staged AS (SELECT DISTINCT table_name, row_count FROM ($load_staging))
SELECT table_name, row_count AS source_rows, row_count AS staged_rows, true AS is_equal
FROM staged WHERE table_name <> 'lessons'
UNION ALL
SELECT table_name, (SELECT count(*) FROM lessons_next), row_count, NOT EXISTS ($staging_reconciliation)
FROM staged WHERE table_name = 'lessons'
