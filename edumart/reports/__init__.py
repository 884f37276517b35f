"""Reports on courses, lessons and learners."""
