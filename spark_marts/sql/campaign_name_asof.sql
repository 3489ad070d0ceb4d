-- Deduplicated network 1 facts with the name in force on their date.
WITH facts AS (
    SELECT date, campaign_id, country_id, state_id, spend, impressions, clicks, 1 AS grain
    FROM detailed_report
    UNION ALL
    SELECT date, campaign_id, country_id, CAST(NULL AS BIGINT), spend, impressions, clicks, 2
    FROM country_report
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY date, campaign_id, country_id
                                     ORDER BY grain, state_id IS NULL, state_id, spend IS NULL, spend,
                                              impressions IS NULL, impressions, clicks IS NULL, clicks) AS rn
        FROM facts) WHERE rn = 1
),
per_day AS (
    SELECT campaign_id, update_date, min(name) AS campaign_name
    FROM campaign_updates WHERE update_date IS NOT NULL GROUP BY ALL
),
iv AS (
    SELECT campaign_id, campaign_name, update_date AS valid_from,
           lead(update_date) OVER (PARTITION BY campaign_id ORDER BY update_date) AS valid_to
    FROM per_day
)
SELECT k.date, k.campaign_id, k.country_id, k.state_id, iv.campaign_name,
       iv.valid_from AS name_valid_from
FROM kept k LEFT JOIN iv ON k.campaign_id = iv.campaign_id AND k.date >= iv.valid_from
 AND (iv.valid_to IS NULL OR k.date < iv.valid_to)
