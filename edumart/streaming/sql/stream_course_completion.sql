$course_completion_rate
