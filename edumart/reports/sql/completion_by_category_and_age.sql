SELECT category, if(age BETWEEN 0 AND 119, age // 10 * 10, NULL) AS age_decade, count(*) AS enrolled,
       count(*) FILTER (lessons_viewed = 0) AS not_started,
       count(*) FILTER (lessons_viewed = lesson_rows) AS completed,
       avg(lessons_viewed / lesson_rows) AS mean_rate
FROM ($completion_all_enrollments)
JOIN (SELECT user_id, max(age) AS age FROM users GROUP BY ALL) USING (user_id)
JOIN (SELECT course_id, min(category) AS category FROM courses GROUP BY ALL) USING (course_id)
JOIN (SELECT course_id, count(*) AS lesson_rows FROM lessons GROUP BY ALL) USING (course_id)
GROUP BY ALL
