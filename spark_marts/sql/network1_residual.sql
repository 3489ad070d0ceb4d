-- Network 1 keeping every state row plus residual country rows.
WITH c AS (
    SELECT date, campaign_id, country_id, sum(spend) AS spend, sum(impressions) AS impressions,
           sum(clicks) AS clicks
    FROM country_report GROUP BY ALL
),
s AS (
    SELECT date, campaign_id, country_id, sum(spend) AS spend, sum(impressions) AS impressions,
           sum(clicks) AS clicks
    FROM detailed_report GROUP BY ALL
),
kept AS (
    SELECT date, campaign_id, country_id, state_id, spend, impressions, clicks
    FROM detailed_report
    UNION ALL
    SELECT x.date, x.campaign_id, x.country_id, CAST(NULL AS BIGINT), x.spend, x.impressions,
           x.clicks
    FROM country_report x
    WHERE NOT EXISTS (SELECT 1 FROM detailed_report d WHERE d.date = x.date
                      AND d.campaign_id = x.campaign_id AND d.country_id = x.country_id)
    UNION ALL
    SELECT c.date, c.campaign_id, c.country_id, CAST(NULL AS BIGINT),
           CAST(c.spend - s.spend AS DECIMAL(18,2)), CAST(c.impressions - s.impressions AS BIGINT),
           CAST(c.clicks - s.clicks AS BIGINT)
    FROM c JOIN s USING (date, campaign_id, country_id)
    WHERE c.spend IS DISTINCT FROM s.spend OR c.impressions IS DISTINCT FROM s.impressions
       OR c.clicks IS DISTINCT FROM s.clicks
)
SELECT k.date, k.campaign_id, cu.name AS campaign_name, k.country_id, gc.country_code,
       gc.name AS country_name, k.state_id, gs.name AS state_name, gs.location_type AS state_type,
       CASE WHEN k.state_id IS NOT NULL THEN 'state' ELSE 'country' END AS geo_granularity,
       k.spend, k.impressions, k.clicks, 'ad_network_1' AS ad_network
FROM kept k
LEFT JOIN campaign_updates cu ON k.campaign_id = cu.campaign_id
LEFT JOIN geo_dictionary gc ON k.country_id = gc.id
LEFT JOIN geo_dictionary gs ON k.state_id = gs.id
