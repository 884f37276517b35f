SELECT duration_min AS delivered, count(*) AS row_count, duration_min::TEXT AS loaded
FROM lessons GROUP BY duration_min
