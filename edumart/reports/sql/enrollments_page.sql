SELECT * FROM ($sorted_enrollments) ORDER BY position LIMIT 1000 OFFSET 1000
