SELECT lesson_id, course_id, title, round(duration_min)::INTEGER AS duration_min FROM lessons
