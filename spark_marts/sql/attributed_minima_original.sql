-- Independent minima over qualifying (play, challenge) pairs per user.
SELECT s.user_id, min(s.song_name) AS first_challenge_song, min(c.challenge_name) AS first_challenge,
       min(s.event_happened_at) AS first_song_played_after_challenge_at
FROM song_played s JOIN challenge_opened c ON s.user_id = c.user_id
WHERE epoch_us(s.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 > 0
  AND epoch_us(s.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 <= 2000
GROUP BY s.user_id
