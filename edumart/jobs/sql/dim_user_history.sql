WITH events AS (
    SELECT *, if(deleted IS TRUE, NULL, struct_pack(name, age, email, registration_date)) AS state
    FROM (FROM user_updates WHERE updated_at IS NOT NULL UNION ALL BY NAME FROM users)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY $change_precedence) = 1
), turns AS (
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY updated_at NULLS FIRST)
), periods AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at NULLS FIRST) AS valid_to
    FROM turns
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY updated_at NULLS FIRST))::INTEGER AS version,
       name, age, email, registration_date, updated_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM periods
WHERE deleted IS NOT TRUE
