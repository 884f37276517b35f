WITH sizes AS (
    SELECT (SELECT count(*) FROM users) AS typed, count(*) AS texts, count(bad_columns) AS bad
    FROM ($load_users_text)
), attempts (attempt, input_rows, invalid_rows) AS (
    SELECT 1, typed, 0 FROM sizes
    UNION ALL SELECT 2, texts, bad FROM sizes
    UNION ALL SELECT 3, texts - bad, 0 FROM sizes
)
SELECT *, invalid_rows = 0 AS committed,
       (sum(if(invalid_rows = 0, input_rows, 0)) OVER (ORDER BY attempt))::BIGINT AS rows_after
FROM attempts
