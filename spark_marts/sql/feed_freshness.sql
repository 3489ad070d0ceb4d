-- Days each feed lags behind 2024-07-01 (limit 2 days).
WITH l AS (
    SELECT 'country_report' AS feed, max(date) AS latest FROM country_report
    UNION ALL SELECT 'detailed_report', max(date) FROM detailed_report
    UNION ALL SELECT 'network2_report', max(date) FROM network2_report
    UNION ALL SELECT 'login_events', CAST(timezone('UTC', max(login_at)) AS DATE) FROM login_events
    UNION ALL SELECT 'song_played', CAST(timezone('UTC', max(event_happened_at)) AS DATE) FROM song_played
    UNION ALL SELECT 'challenge_opened', CAST(timezone('UTC', max(event_happened_at)) AS DATE) FROM challenge_opened
)
SELECT feed, latest, CAST(DATE '2024-07-01' - latest AS INTEGER) AS lag_days,
       coalesce(DATE '2024-07-01' - latest <= 2, false) AS fresh
FROM l
