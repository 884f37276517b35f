WITH stored AS ($course_completion_rate), refreshed AS (WITH $star_with_next_views $course_completion)
SELECT *, 1::BIGINT AS stored_copies, 0::BIGINT AS current_copies FROM (FROM stored EXCEPT FROM refreshed)
UNION ALL
SELECT *, 0, 1 FROM (FROM refreshed EXCEPT FROM stored)
