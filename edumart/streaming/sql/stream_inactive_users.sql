$inactive_users_summary
