-- Per-network comparison.
WITH mart AS (@marketing_mart)

SELECT ad_network, count(DISTINCT campaign_id) AS num_campaigns,
       count(DISTINCT country_code) AS num_countries, sum(spend) AS total_spend,
       sum(impressions) AS total_impressions, sum(clicks) AS total_clicks,
       round(CAST(sum(spend) AS DOUBLE) / nullif(sum(clicks), 0), 2) AS blended_cpc,
       round(100.0 * sum(clicks) / nullif(sum(impressions), 0), 2) AS blended_ctr
FROM mart GROUP BY ad_network ORDER BY total_spend DESC NULLS LAST
