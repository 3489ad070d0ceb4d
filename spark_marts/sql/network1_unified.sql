-- Network 1 with one row per (date, campaign, country), names attached.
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
)
SELECT k.date, k.campaign_id, cu.name AS campaign_name, k.country_id, gc.country_code,
       gc.name AS country_name, k.state_id, gs.name AS state_name, gs.location_type AS state_type,
       CASE WHEN k.state_id IS NOT NULL THEN 'state' ELSE 'country' END AS geo_granularity,
       k.spend, k.impressions, k.clicks, 'ad_network_1' AS ad_network
FROM kept k
LEFT JOIN campaign_updates cu ON k.campaign_id = cu.campaign_id
LEFT JOIN geo_dictionary gc ON k.country_id = gc.id
LEFT JOIN geo_dictionary gs ON k.state_id = gs.id
