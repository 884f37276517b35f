SELECT course_id, coalesce(sum(duration_min), 0)::DECIMAL(19, 0) AS minutes FROM ($dim_lesson)
GROUP BY course_id
