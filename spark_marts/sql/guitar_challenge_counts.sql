-- Distinct guitar challenge events per user.
SELECT user_id, count(DISTINCT event_id) AS challenge_times
FROM challenge_opened WHERE instrument = 'guitar' GROUP BY user_id
