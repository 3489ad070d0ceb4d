WITH active AS (
  SELECT DISTINCT user_id, CAST(event_happened_at AS DATE) AS day
  FROM (SELECT user_id, event_happened_at FROM song_played UNION ALL SELECT user_id, event_happened_at FROM challenge_opened)
  WHERE user_id IS NOT NULL AND event_happened_at IS NOT NULL
)
SELECT d.day, count(DISTINCT CASE WHEN a.day = d.day THEN a.user_id END) AS active_1d,
       count(DISTINCT CASE WHEN a.day > d.day - 7 THEN a.user_id END) AS active_7d,
       count(DISTINCT a.user_id) AS active_28d
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
