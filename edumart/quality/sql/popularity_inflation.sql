SELECT lesson_id, mart_views, true_views,
       CASE WHEN true_views = 0 THEN 'unviewed' WHEN listings > 1 THEN 'repeated_lesson'
            ELSE 'repeated_course' END AS cause
FROM (
    SELECT lesson_id, sum(total_views)::BIGINT AS mart_views,
           (SELECT count(*) FROM lesson_views v WHERE v.lesson_id = m.lesson_id) AS true_views,
           (SELECT count(*) FROM lessons l WHERE l.lesson_id = m.lesson_id) AS listings
    FROM ($lesson_popularity_summary) m
    WHERE lesson_id IS NOT NULL
    GROUP BY lesson_id
)
WHERE mart_views > true_views
