-- One row per user: country and time of the earliest login (ties: smallest country).
SELECT user_id, country, login_at AS first_login FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY login_at IS NULL, login_at, country NULLS LAST) AS rn
    FROM login_events) WHERE rn = 1
