WITH plays AS (
    SELECT course_id, viewed_at, viewed_at + to_seconds(seconds) AS ends_at
    FROM (SELECT DISTINCT * FROM lesson_views WHERE viewed_at IS NOT NULL)
    JOIN (SELECT course_id, lesson_id, (max(duration_min) * 60)::BIGINT AS seconds FROM lessons GROUP BY ALL)
        USING (lesson_id)
    WHERE course_id IS NOT NULL AND seconds > 0
), levels AS (
    SELECT course_id, (sum(step) OVER (PARTITION BY course_id ORDER BY peak_at))::BIGINT AS peak_views,
           peak_at
    FROM (SELECT course_id, unnest([viewed_at, ends_at]) AS peak_at, unnest([1, -1]) AS step FROM plays)
)
SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY peak_views DESC, peak_at) = 1
