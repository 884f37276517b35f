FROM user_updates
WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, $change_precedence) = 1
