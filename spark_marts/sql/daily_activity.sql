-- Per UTC day: distinct players, challenge openers and signups.
WITH rows AS (
    SELECT CAST(timezone('UTC', min(login_at)) AS DATE) AS day, 'signup' AS kind, user_id
    FROM login_events WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(login_at) IS NOT NULL
    UNION
    SELECT CAST(timezone('UTC', event_happened_at) AS DATE), 'player', user_id FROM song_played
    WHERE user_id IS NOT NULL AND event_happened_at IS NOT NULL
    UNION
    SELECT CAST(timezone('UTC', event_happened_at) AS DATE), 'challenger', user_id
    FROM challenge_opened WHERE user_id IS NOT NULL AND event_happened_at IS NOT NULL
)
SELECT day, count(*) FILTER (WHERE kind = 'player') AS players,
       count(*) FILTER (WHERE kind = 'challenger') AS challengers,
       count(*) FILTER (WHERE kind = 'signup') AS signups
FROM rows GROUP BY day
