WITH events AS (
  SELECT user_id, event_happened_at AS t, event_id AS play, NULL AS challenge, song_name FROM song_played
  UNION ALL
  SELECT user_id, event_happened_at, NULL, event_id, NULL FROM challenge_opened
), gaps AS (
  SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap
  FROM events WHERE user_id IS NOT NULL AND t IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN gap < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(DISTINCT play) AS plays,
       count(DISTINCT challenge) AS challenges, count(DISTINCT song_name) AS songs
FROM numbered GROUP BY user_id, session
