-- Each play's latest earlier challenge of the user within 2 s (ties: largest event id).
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
)
SELECT * FROM closest
