SELECT user_id, course_id, (enrolled_at::DATE - registration_date)::INTEGER AS days_since_registration
FROM enrollments JOIN users USING (user_id)
