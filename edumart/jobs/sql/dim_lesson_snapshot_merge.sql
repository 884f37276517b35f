WITH sides AS (
    SELECT lesson_id, count(*) FILTER (NOT newer) AS old_rows, count(*) FILTER (newer) AS new_rows,
           list_sort(list((course_id, title, round(duration_min))) FILTER (NOT newer)) AS old_values,
           list_sort(list((course_id, title, round(duration_min))) FILTER (newer)) AS new_values
    FROM (SELECT *, false AS newer FROM lessons UNION ALL SELECT *, true FROM lessons_next)
    WHERE lesson_id IS NOT NULL
    GROUP BY lesson_id
)
SELECT lesson_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
            WHEN old_values IS NOT DISTINCT FROM new_values THEN 'unchanged'
            ELSE 'changed' END AS change_type,
       old_rows, new_rows
FROM sides
