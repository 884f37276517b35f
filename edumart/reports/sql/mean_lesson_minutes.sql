-- Rounded to 19 places in whole numbers, because DuckDB divides decimals as doubles.
WITH lengths AS (
    SELECT course_id, sum(duration_min) AS minutes, count(duration_min) AS timed
    FROM ($dim_lesson) GROUP BY course_id
)
SELECT course_id,
       ((2 * minutes * 10000000000000000000 + sign(minutes) * timed) // nullif(2 * timed, 0))::DECIMAL(38, 0)
           * 0.0000000000000000001 AS mean_minutes
FROM lengths
