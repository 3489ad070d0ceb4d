-- Monthly totals per network and country.
WITH mart AS (@marketing_mart)

, g AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, ad_network, country_code, sum(spend) AS spend,
           sum(impressions) AS impressions, sum(clicks) AS clicks
    FROM mart GROUP BY ALL
)
SELECT month_start, ad_network, country_code, spend, impressions, clicks,
       CASE WHEN impressions > 0 THEN CAST(spend AS DOUBLE) / impressions ELSE 0.0 END AS cpm,
       CASE WHEN clicks > 0 THEN CAST(spend AS DOUBLE) / clicks ELSE 0.0 END AS cpc,
       CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / impressions * 100 ELSE 0.0 END AS ctr
FROM g
