-- Per challenge name, the opens that a play of the same user followed within 2 s.
WITH opened AS (
    SELECT c.*, EXISTS (SELECT 1 FROM song_played p
                        WHERE p.user_id = c.user_id AND p.event_happened_at > c.event_happened_at
                          AND epoch_us(p.event_happened_at) // 1000
                              - epoch_us(c.event_happened_at) // 1000 <= 2000) AS led
    FROM challenge_opened c
)
SELECT challenge_name, count(DISTINCT event_id) AS opens, count(DISTINCT user_id) AS users,
       count(DISTINCT event_id) FILTER (WHERE led) AS played_opens,
       100.0::DOUBLE * count(DISTINCT event_id) FILTER (WHERE led) / count(DISTINCT event_id) AS conversion_pct
FROM opened GROUP BY challenge_name
