-- Users of the activity dimension per country and signup date.
SELECT country, CAST(first_login AS DATE) AS signup_date, count(*) AS users,
       count(first_played_at) AS players,
       count(first_song_played_after_challenge_at) AS challenge_players,
       coalesce(sum(challenge_times), 0) AS challenge_times, max(last_played_at) AS last_played_at
FROM (@user_activity_dim) d WHERE user_id IS NOT NULL GROUP BY ALL
