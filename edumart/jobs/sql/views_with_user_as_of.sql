WITH changes AS (
    SELECT user_id, updated_at, bool_or(deleted IS TRUE) AS closed, max(age) AS age
    FROM user_updates GROUP BY ALL
), views AS (
    SELECT *, (SELECT max(updated_at) FROM changes c
               WHERE c.user_id = v.user_id AND updated_at <= viewed_at) AS changed_at
    FROM lesson_views_next v
)
SELECT v.user_id, lesson_id, viewed_at,
       CASE WHEN closed THEN 'deleted' WHEN NOT closed THEN 'updated'
            WHEN u.user_id IS NOT NULL THEN 'original' ELSE 'unknown' END AS account_state,
       CASE WHEN closed THEN NULL WHEN NOT closed THEN c.age ELSE u.age END AS age
FROM views v
LEFT JOIN changes c ON c.user_id = v.user_id AND c.updated_at = v.changed_at
LEFT JOIN (SELECT user_id, max(age) AS age FROM users GROUP BY ALL) u ON u.user_id = v.user_id
