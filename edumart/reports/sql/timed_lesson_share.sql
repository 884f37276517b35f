SELECT course_id,
       ((200 * count(duration_min) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(22, 2) AS timed_share
FROM lessons GROUP BY course_id
