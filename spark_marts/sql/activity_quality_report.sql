-- Violations of the activity dimension's checks.
WITH dim AS (@user_activity_dim),
found AS (
    SELECT 'user_id_null' AS "check", count(*) AS violations FROM dim WHERE user_id IS NULL
    UNION ALL SELECT 'first_login_null', count(*) FROM dim WHERE first_login IS NULL
    UNION ALL SELECT 'play_before_login', count(*) FROM dim WHERE first_played_at < first_login
    UNION ALL SELECT 'plays_out_of_order', count(*) FROM dim WHERE first_played_at > last_played_at
    UNION ALL SELECT 'challenge_play_out_of_range', count(*) FROM dim
        WHERE first_song_played_after_challenge_at NOT BETWEEN first_played_at AND last_played_at
    UNION ALL SELECT 'user_id_repeated', count(*) FROM (
        SELECT user_id FROM dim WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
    UNION ALL SELECT 'login_incomplete', count(*) FROM login_events WHERE user_id IS NULL OR login_at IS NULL
    UNION ALL SELECT 'play_incomplete', count(*) FROM song_played
        WHERE user_id IS NULL OR event_happened_at IS NULL
    UNION ALL SELECT 'challenge_incomplete', count(*) FROM challenge_opened
        WHERE user_id IS NULL OR event_happened_at IS NULL
    UNION ALL SELECT 'player_without_login', count(DISTINCT user_id) FROM song_played
        WHERE user_id NOT IN (SELECT user_id FROM login_events WHERE user_id IS NOT NULL)
    UNION ALL SELECT 'challenger_without_login', count(DISTINCT user_id) FROM challenge_opened
        WHERE user_id NOT IN (SELECT user_id FROM login_events WHERE user_id IS NOT NULL)
)
SELECT "check", violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM found
