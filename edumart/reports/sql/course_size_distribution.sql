WITH sizes AS ($lessons_per_course)
SELECT lessons_in_course, count(*) AS courses FROM sizes GROUP BY lessons_in_course
