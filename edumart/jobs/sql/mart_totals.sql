SELECT mart, count(amount) AS row_count, coalesce(sum(amount), 0)::BIGINT AS amount_sum
FROM (VALUES ('lesson_popularity_summary'), ('inactive_users_summary'), ('course_completion_rate')) m (mart)
LEFT JOIN ($mart_rows) USING (mart)
GROUP BY mart
