-- Network 1 keeping every state row, country rows only for groups without states.
WITH kept AS (
    SELECT date, campaign_id, country_id, state_id, spend, impressions, clicks
    FROM detailed_report
    UNION ALL
    SELECT c.date, c.campaign_id, c.country_id, CAST(NULL AS BIGINT), c.spend, c.impressions,
           c.clicks
    FROM country_report c
    WHERE NOT EXISTS (SELECT 1 FROM detailed_report d WHERE d.date = c.date
                      AND d.campaign_id = c.campaign_id AND d.country_id = c.country_id)
)
SELECT k.date, k.campaign_id, cu.name AS campaign_name, k.country_id, gc.country_code,
       gc.name AS country_name, k.state_id, gs.name AS state_name, gs.location_type AS state_type,
       CASE WHEN k.state_id IS NOT NULL THEN 'state' ELSE 'country' END AS geo_granularity,
       k.spend, k.impressions, k.clicks, 'ad_network_1' AS ad_network
FROM kept k
LEFT JOIN campaign_updates cu ON k.campaign_id = cu.campaign_id
LEFT JOIN geo_dictionary gc ON k.country_id = gc.id
LEFT JOIN geo_dictionary gs ON k.state_id = gs.id
