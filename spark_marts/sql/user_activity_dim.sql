-- The activity dimension, one row per user with a login.
WITH m AS (
    SELECT p.user_id, p.event_id AS song_event_id, p.song_name,
           p.event_happened_at AS song_played_at, c.event_id AS challenge_event_id,
           c.challenge_name, c.event_happened_at AS challenge_happened_at,
           row_number() OVER (PARTITION BY p.user_id, p.event_id
                              ORDER BY c.event_happened_at DESC, c.event_id DESC,
                                       c.challenge_name DESC NULLS LAST, p.event_happened_at DESC,
                                       p.song_name DESC NULLS LAST) AS rn
    FROM song_played p JOIN challenge_opened c
      ON c.user_id = p.user_id AND c.event_happened_at < p.event_happened_at
     AND epoch_us(p.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 <= 2000
),
closest AS (
    SELECT user_id, song_event_id, song_name, song_played_at, challenge_event_id,
           challenge_name, challenge_happened_at
    FROM m WHERE rn = 1
),
attr AS (
    SELECT user_id, song_name AS first_challenge_song, challenge_name AS first_challenge,
           song_played_at AS first_song_played_after_challenge_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY song_played_at,
                                     song_name NULLS FIRST, challenge_name NULLS FIRST) AS rn
        FROM closest) WHERE rn = 1
),
spine AS (
    SELECT user_id, country, login_at AS first_login FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
                                     ORDER BY login_at IS NULL, login_at, country NULLS LAST) AS rn
        FROM login_events) WHERE rn = 1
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
)
SELECT s.user_id, s.country, s.first_login, fs.first_song_name, fs.first_played_at,
       ls.last_played_at, ls.last_played_song_name, gc.challenge_times,
       attr.first_challenge_song, attr.first_challenge, attr.first_song_played_after_challenge_at
FROM spine s
LEFT JOIN fs ON fs.user_id = s.user_id
LEFT JOIN ls ON ls.user_id = s.user_id
LEFT JOIN gc ON gc.user_id = s.user_id
LEFT JOIN attr ON attr.user_id = s.user_id
