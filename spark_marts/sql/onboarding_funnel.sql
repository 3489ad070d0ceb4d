WITH signups AS (
  SELECT user_id, min(login_at) AS s, min(login_at) + INTERVAL 168 HOUR AS until
  FROM login_events WHERE user_id IS NOT NULL AND login_at IS NOT NULL GROUP BY user_id
), opened AS (
  SELECT user_id, s, until, (SELECT min(event_happened_at) FROM challenge_opened c
    WHERE c.user_id = u.user_id AND event_happened_at BETWEEN s AND until) AS c FROM signups u
), played AS (
  SELECT *, (SELECT min(event_happened_at) FROM song_played p
    WHERE p.user_id = u.user_id AND event_happened_at > c AND event_happened_at <= until) AS p FROM opened u
), returned AS (
  SELECT *, (SELECT min(event_happened_at) FROM song_played r
    WHERE r.user_id = u.user_id AND CAST(event_happened_at AS DATE) > CAST(p AS DATE) AND event_happened_at <= until) AS r
  FROM played u
), steps AS (
  SELECT date_trunc('week', s)::DATE AS cohort_week, step_no, step, epoch_us(t) - epoch_us(s) AS after
  FROM returned, LATERAL (VALUES (1, 'signup', s), (2, 'challenge', c), (3, 'play', p), (4, 'return', r)) v(step_no, step, t)
)
SELECT cohort_week, step_no, step, count(after) AS users, 100.0 * count(after) / count(*) AS pct_of_signups,
       median(after) / 3600000000.0 AS median_hours
FROM steps GROUP BY cohort_week, step_no, step
