-- Rounded half up in whole numbers, because DuckDB divides decimals as doubles.
((200 * lessons_viewed + lessons_in_course) // nullif(2 * lessons_in_course, 0) * 0.01)::DECIMAL(22, 2)
