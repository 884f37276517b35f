SELECT l.*, c.title AS course_title,
       (SELECT count(*) FROM ($fact_lesson_views) v WHERE v.lesson_id = l.lesson_id) AS views
FROM ($dim_lesson) l LEFT JOIN courses c ON c.course_id = l.course_id
