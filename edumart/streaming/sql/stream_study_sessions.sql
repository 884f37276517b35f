SELECT user_id, session_start, session_end, views FROM ($study_sessions)
