SELECT course_id, count(*) AS lessons_in_course FROM lessons GROUP BY course_id
