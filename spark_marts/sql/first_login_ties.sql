-- Login rows at their user's earliest login time.
SELECT user_id, country, login_at FROM login_events l
WHERE user_id IS NOT NULL AND login_at = (
    SELECT min(login_at) FROM login_events m WHERE m.user_id = l.user_id)
