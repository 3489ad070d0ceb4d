WITH led AS (SELECT DISTINCT song_event_id FROM (@closest_challenge_per_play))
SELECT lower(trim(song_name, ' ')) AS song, count(DISTINCT event_id) AS plays, count(DISTINCT user_id) AS players,
       count(DISTINCT song_event_id) AS challenge_plays, 100.0 * count(DISTINCT song_event_id) / count(DISTINCT event_id) AS challenge_pct
FROM song_played LEFT JOIN led ON song_event_id = event_id
GROUP BY lower(trim(song_name, ' '))
