-- Each user's latest play by event time (ties: largest title).
SELECT user_id, song_name, event_happened_at AS last_played_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_happened_at IS NOT NULL DESC,
                                 event_happened_at DESC, song_name DESC NULLS LAST) AS rn
    FROM song_played) WHERE rn = 1
