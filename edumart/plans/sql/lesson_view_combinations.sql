SELECT l.lesson_id, l.title AS lesson_title, c.course_id, c.title AS course_title,
       v.lesson_id AS viewed_lesson_id, v.user_id, v.viewed_at
FROM dim_lesson l
LEFT JOIN dim_course c ON c.course_id = l.course_id
LEFT JOIN fact_lesson_views v ON v.lesson_id = l.lesson_id
