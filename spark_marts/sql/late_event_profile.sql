-- Late arrivals per event log and UTC event date.
WITH r AS (
    SELECT 'login_events' AS table_name, login_at AS t, received_at FROM login_events
    UNION ALL SELECT 'song_played', event_happened_at, received_at FROM song_played
    UNION ALL SELECT 'challenge_opened', event_happened_at, received_at FROM challenge_opened
)
SELECT table_name, CAST(CAST(epoch_us(t) // 86400000000 AS INTEGER) * INTERVAL 1 DAY + DATE '1970-01-01' AS DATE) AS event_date,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(t) > 3600000000) AS late_rows,
       max(CAST(floor((epoch_us(received_at) - epoch_us(t)) / 1000000.0) AS BIGINT)) AS max_delay_s
FROM r WHERE t IS NOT NULL GROUP BY ALL
