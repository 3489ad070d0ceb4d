-- Ad spend against signups and players, per month and country.
WITH ads AS (@normalize_currency),
places AS (
    SELECT id, min(nullif(upper(country_code), '')) AS country FROM geo_dictionary GROUP BY id
),
costs AS (
    SELECT date_trunc('month', a.date) AS month_start,
           CASE WHEN a.ad_network = 'ad_network_1' THEN p.country ELSE nullif(upper(a.country_code), '') END AS country,
           a.usd_spend, a.clicks
    FROM ads a LEFT JOIN places p ON p.id = a.country_id
    WHERE a.report <> 'detailed_report' OR NOT EXISTS (
        SELECT 1 FROM country_report c
        WHERE c.date = a.date AND c.campaign_id = a.campaign_id AND c.country_id = a.country_id)
),
firsts AS (
    SELECT user_id, min(login_at) AS login_at FROM login_events WHERE user_id IS NOT NULL GROUP BY user_id
),
users AS (
    SELECT f.user_id, date_trunc('month', CAST(f.login_at AS DATE)) AS month_start,
           min(nullif(upper(l.country), '')) AS country
    FROM firsts f JOIN login_events l USING (user_id, login_at) GROUP BY ALL
),
joined AS (
    SELECT month_start, country, usd_spend, clicks, 0 AS signup, 0 AS player FROM costs
    UNION ALL
    SELECT month_start, country, NULL, NULL, 1, CAST(user_id IN (
        SELECT user_id FROM song_played WHERE user_id IS NOT NULL) AS INTEGER) FROM users
)
SELECT CAST(month_start AS DATE) AS month_start, country, coalesce(sum(usd_spend), 0) AS spend,
       coalesce(sum(clicks), 0) AS clicks, sum(signup) AS signups, sum(player) AS players,
       CAST(coalesce(sum(usd_spend), 0) AS DOUBLE) / nullif(sum(signup), 0) AS cost_per_signup
FROM joined GROUP BY ALL
