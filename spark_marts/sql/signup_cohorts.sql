-- Weekly signup cohorts and the share of users reaching each activity.
WITH u AS (
    SELECT user_id, min(login_at) AS first_login FROM login_events
    WHERE user_id IS NOT NULL GROUP BY user_id
),
p AS (
    SELECT event_id, max(user_id) AS user_id, max(event_happened_at) AS t
    FROM song_played GROUP BY event_id
),
f AS (
    SELECT u.user_id,
           CAST(date_trunc('week', CAST(timezone('UTC', u.first_login) AS DATE)) AS DATE) AS cohort_week,
           EXISTS (SELECT 1 FROM song_played s WHERE s.user_id = u.user_id
                   AND s.event_happened_at IS NOT NULL) AS played,
           EXISTS (SELECT 1 FROM p JOIN challenge_opened c ON c.user_id = p.user_id
                   AND c.event_happened_at < p.t
                   AND epoch_us(p.t) // 1000 - epoch_us(c.event_happened_at) // 1000 <= 2000
                   WHERE p.user_id = u.user_id) AS hit,
           EXISTS (SELECT 1 FROM challenge_opened c WHERE c.user_id = u.user_id
                   AND c.instrument = 'guitar') AS guitar
    FROM u
),
g AS (
    SELECT cohort_week, count(*) AS users, count(*) FILTER (WHERE played) AS players,
           count(*) FILTER (WHERE hit) AS from_challenge,
           count(*) FILTER (WHERE guitar) AS guitar_users
    FROM f GROUP BY cohort_week
)
SELECT cohort_week, users, players, from_challenge, guitar_users,
       round(100.0 * players / users, 2) AS pct_players,
       round(100.0 * from_challenge / users, 2) AS pct_from_challenge,
       round(100.0 * guitar_users / users, 2) AS pct_guitar_users
FROM g
