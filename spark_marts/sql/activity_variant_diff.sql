-- Per user: row counts of both activity variants and whether they agree.
WITH rw AS (@user_activity_dim),
og AS (@user_activity_dim_original),
r AS (
    SELECT user_id, count(*) AS n, min(first_login) AS fl, min(first_challenge_song) AS s,
           min(first_challenge) AS c, min(first_song_played_after_challenge_at) AS t
    FROM rw WHERE user_id IS NOT NULL GROUP BY user_id
),
o AS (
    SELECT user_id, count(*) AS n, min(first_login) AS fl, min(first_challenge_song) AS s,
           min(first_challenge) AS c, min(first_song_played_after_challenge_at) AS t
    FROM og WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT coalesce(r.user_id, o.user_id) AS user_id, coalesce(r.n, 0) AS rewrite_rows,
       coalesce(o.n, 0) AS original_rows,
       coalesce(r.n IS NOT NULL AND o.n IS NOT NULL AND r.fl IS NOT DISTINCT FROM o.fl, false)
           AS same_first_login,
       coalesce(r.n IS NOT NULL AND o.n IS NOT NULL AND r.s IS NOT DISTINCT FROM o.s
                AND r.c IS NOT DISTINCT FROM o.c AND r.t IS NOT DISTINCT FROM o.t, false)
           AS same_attribution
FROM r FULL OUTER JOIN o ON r.user_id = o.user_id
