SELECT a.user_id, a.user_name, a.course_id, a.course_title,
       a.lessons_viewed AS old_viewed, b.lessons_viewed AS new_viewed,
       a.completion_rate AS old_rate, b.completion_rate AS new_rate,
       b.lessons_viewed = b.lessons_in_course AS finished
FROM ($course_completion_rate) a
JOIN (WITH $star_with_next_views $course_completion) b
    ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.user_name IS NOT DISTINCT FROM b.user_name
    AND a.course_id = b.course_id AND a.course_title IS NOT DISTINCT FROM b.course_title
WHERE a.lessons_viewed <> b.lessons_viewed
