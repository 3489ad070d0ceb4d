-- Every play event flagged when a challenge preceded it within 2 s.
WITH p AS (
    SELECT event_id, max(user_id) AS user_id, max(song_name) AS song_name,
           max(event_happened_at) AS event_happened_at
    FROM song_played GROUP BY event_id
)
SELECT p.event_id, p.user_id, p.song_name, p.event_happened_at,
       EXISTS (SELECT 1 FROM challenge_opened c
               WHERE c.user_id = p.user_id AND c.event_happened_at < p.event_happened_at
                 AND epoch_us(p.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 <= 2000
              ) AS from_challenge
FROM p
