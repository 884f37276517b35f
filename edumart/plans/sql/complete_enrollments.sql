FROM enrollments WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_at IS NOT NULL
