SELECT course_id, title, category FROM courses
