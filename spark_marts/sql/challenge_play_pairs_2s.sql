-- Every play with every earlier challenge of the user within (0, 2000] ms.
SELECT s.user_id, s.event_id AS song_event_id, c.event_id AS challenge_event_id, s.song_name,
       c.challenge_name,
       epoch_us(s.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 AS gap_ms
FROM song_played s JOIN challenge_opened c ON s.user_id = c.user_id
WHERE epoch_us(s.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 > 0
  AND epoch_us(s.event_happened_at) // 1000 - epoch_us(c.event_happened_at) // 1000 <= 2000
