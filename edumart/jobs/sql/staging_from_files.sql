SELECT 'csv' AS file_format, * FROM users UNION ALL SELECT 'json', * FROM users
