WITH ordered AS (
    SELECT *, (row_number() OVER (PARTITION BY course_id ORDER BY lesson_id))::INTEGER AS position
    FROM ($course_lessons)
), viewed AS (
    SELECT DISTINCT user_id, lesson_id FROM lesson_views WHERE user_id IS NOT NULL
), seen AS (
    SELECT course_id, lesson_id, rank() OVER (PARTITION BY course_id, user_id ORDER BY lesson_id) AS nth
    FROM ordered JOIN viewed USING (lesson_id)
), counts AS (
    SELECT course_id, lesson_id, position, count(nth) AS viewers,
           count(*) FILTER (nth = position) AS unbroken_viewers
    FROM ordered LEFT JOIN seen USING (course_id, lesson_id)
    GROUP BY ALL
)
SELECT *, unbroken_viewers / nullif(first(viewers) OVER course, 0) AS retention
FROM counts
WINDOW course AS (PARTITION BY course_id ORDER BY position)
