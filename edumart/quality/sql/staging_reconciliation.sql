SELECT lesson_id, course_id, title, duration_min,
       count(*) FILTER (staged) AS staged_copies, count(*) FILTER (NOT staged) AS source_copies
FROM (SELECT *, true AS staged FROM lessons UNION ALL SELECT *, false FROM lessons_next)
GROUP BY ALL
HAVING staged_copies <> source_copies
