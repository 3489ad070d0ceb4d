-- The daily cross-network marketing mart with default options.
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
n1 AS (
    SELECT k.date, 'ad_network_1' AS ad_network, k.campaign_id, cu.name AS campaign_name,
           gc.country_code, gc.name AS country_name, gs.name AS state_name,
           gs.location_type AS state_type,
           CASE WHEN k.state_id IS NOT NULL THEN 'state' ELSE 'country' END AS geo_granularity,
           k.spend, k.impressions, k.clicks
    FROM kept k
    LEFT JOIN campaign_updates cu ON k.campaign_id = cu.campaign_id
    LEFT JOIN geo_dictionary gc ON k.country_id = gc.id
    LEFT JOIN geo_dictionary gs ON k.state_id = gs.id
),
n2 AS (
    SELECT date, 'ad_network_2' AS ad_network, id AS campaign_id, campaign_name,
           regexp_extract(campaign_name, '_([A-Z]{2})_', 1) AS country_code,
           CAST(NULL AS VARCHAR) AS country_name, CAST(NULL AS VARCHAR) AS state_name,
           CAST(NULL AS VARCHAR) AS state_type, 'country' AS geo_granularity,
           spend, impressions, clicks
    FROM network2_report
),
u AS (SELECT * FROM n1 UNION ALL SELECT * FROM n2)
SELECT date, ad_network, campaign_id, campaign_name, country_code, country_name, state_name,
       state_type, geo_granularity, spend, impressions, clicks,
       CASE WHEN impressions > 0 THEN CAST(spend AS DOUBLE) / impressions ELSE 0.0 END AS cpm,
       CASE WHEN clicks > 0 THEN CAST(spend AS DOUBLE) / clicks ELSE 0.0 END AS cpc,
       CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / impressions * 100 ELSE 0.0 END AS ctr
FROM u
