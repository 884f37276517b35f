SELECT viewed_at::DATE AS view_date, count(*) AS staged_rows,
       count(*) FILTER (lesson_id IS NULL) AS null_lesson_rows,
       count(lesson_id) FILTER (pairs = 0) AS unknown_lesson_rows,
       sum(greatest(pairs - 1, 0))::BIGINT AS extra_rows, sum(pairs)::BIGINT AS fact_rows
FROM (SELECT *, (SELECT count(*) FROM lessons l WHERE l.lesson_id = v.lesson_id) AS pairs FROM lesson_views v)
GROUP BY ALL
