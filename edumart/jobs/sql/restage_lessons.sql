SELECT * FROM lessons_next
