-- Weekly retention of signup cohorts, weeks without plays included.
WITH users AS (
    SELECT user_id, CAST(date_trunc('week', min(login_at)) AS DATE) AS cohort_week
    FROM login_events WHERE user_id IS NOT NULL AND login_at IS NOT NULL GROUP BY user_id
),
played AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_happened_at) AS DATE) AS week
    FROM song_played WHERE event_happened_at IS NOT NULL
),
weeks AS (
    SELECT DISTINCT u.cohort_week, n.i AS week_no
    FROM users u, range(0, 200) n(i)
    WHERE u.cohort_week + CAST(7 * n.i AS INTEGER) <= (SELECT max(week) FROM played)
)
SELECT w.cohort_week, CAST(w.week_no AS INTEGER) AS week_no, count(DISTINCT u.user_id) AS cohort_users,
       count(DISTINCT p.user_id) AS active_users,
       100.0::DOUBLE * count(DISTINCT p.user_id) / count(DISTINCT u.user_id) AS retention_pct
FROM weeks w JOIN users u ON u.cohort_week = w.cohort_week
LEFT JOIN played p ON p.user_id = u.user_id AND p.week = w.cohort_week + CAST(7 * w.week_no AS INTEGER)
GROUP BY w.cohort_week, w.week_no
