-- Plays per user and how many started from a challenge.
WITH p AS (
    SELECT event_id, max(user_id) AS user_id, max(event_happened_at) AS event_happened_at
    FROM song_played GROUP BY event_id
),
f AS (
    SELECT p.event_id, p.user_id,
           EXISTS (SELECT 1 FROM challenge_opened c
                   WHERE c.user_id = p.user_id AND c.event_happened_at < p.event_happened_at
                     AND epoch_us(p.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 <= 2000
                  ) AS hit
    FROM p
)
SELECT user_id, count(DISTINCT event_id) AS plays,
       count(DISTINCT event_id) FILTER (WHERE hit) AS plays_from_challenge,
       count(DISTINCT event_id) FILTER (WHERE hit) > 0 AS any_from_challenge
FROM f WHERE user_id IS NOT NULL GROUP BY user_id
