-- The original activity variant: tied first logins kept, independent attribution minima.
WITH spine AS (
    SELECT user_id, country, login_at AS first_login FROM login_events l
    WHERE user_id IS NOT NULL AND login_at = (
        SELECT min(login_at) FROM login_events m WHERE m.user_id = l.user_id)
),
fs AS (
    SELECT user_id, song_name AS first_song_name, event_happened_at AS first_played_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_happened_at IS NULL,
                                     event_happened_at, song_name NULLS FIRST) AS rn
        FROM song_played) WHERE rn = 1
),
ls AS (
    SELECT user_id, song_name AS last_played_song_name, event_happened_at AS last_played_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_happened_at IS NOT NULL DESC,
                                     event_happened_at DESC, song_name DESC NULLS LAST) AS rn
        FROM song_played) WHERE rn = 1
),
gc AS (
    SELECT user_id, count(DISTINCT event_id) AS challenge_times
    FROM challenge_opened WHERE instrument = 'guitar' GROUP BY user_id
),
mins AS (
    SELECT s.user_id, min(s.song_name) AS first_challenge_song,
           min(c.challenge_name) AS first_challenge,
           min(s.event_happened_at) AS first_song_played_after_challenge_at
    FROM song_played s JOIN challenge_opened c ON s.user_id = c.user_id
    WHERE epoch_us(s.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 > 0
      AND epoch_us(s.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 <= 2000
    GROUP BY s.user_id
)
SELECT s.user_id, s.country, s.first_login, fs.first_song_name, fs.first_played_at,
       ls.last_played_at, ls.last_played_song_name, gc.challenge_times,
       mins.first_challenge_song, mins.first_challenge, mins.first_song_played_after_challenge_at
FROM spine s
LEFT JOIN fs ON fs.user_id = s.user_id
LEFT JOIN ls ON ls.user_id = s.user_id
LEFT JOIN gc ON gc.user_id = s.user_id
LEFT JOIN mins ON mins.user_id = s.user_id
