-- Each user's earliest play (ties: smallest title).
SELECT user_id, song_name, event_happened_at AS first_played_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_happened_at IS NULL,
                                 event_happened_at, song_name NULLS FIRST) AS rn
    FROM song_played) WHERE rn = 1
