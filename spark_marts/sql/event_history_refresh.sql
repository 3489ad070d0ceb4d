WITH logins AS (
  SELECT 'login' AS kind, NULL::BIGINT AS event_id, user_id, login_at AS event_at, NULL::VARCHAR AS name,
         NULL::VARCHAR AS instrument, country, max(received_at) AS received_at, count(DISTINCT received_at) AS deliveries
  FROM login_events GROUP BY user_id, country, login_at
), opened AS (
  SELECT 'play' AS kind, event_id, user_id, event_happened_at, song_name AS name, NULL::VARCHAR AS instrument, received_at
  FROM song_played
  UNION ALL
  SELECT 'challenge', event_id, user_id, event_happened_at, challenge_name, instrument, received_at FROM challenge_opened
)
SELECT * FROM logins
UNION ALL
SELECT kind, event_id,
       arg_max(user_id, received_at) FILTER (WHERE user_id IS NOT NULL),
       arg_max(event_happened_at, received_at) FILTER (WHERE event_happened_at IS NOT NULL),
       arg_max(name, received_at) FILTER (WHERE name IS NOT NULL),
       arg_max(instrument, received_at) FILTER (WHERE instrument IS NOT NULL),
       NULL::VARCHAR, max(received_at), count(DISTINCT received_at)
FROM opened GROUP BY kind, event_id
