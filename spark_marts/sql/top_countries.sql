-- Ten countries with the most spend.
WITH mart AS (@marketing_mart)

SELECT country_code, max(country_name) AS country_name,
       count(DISTINCT campaign_id) AS num_campaigns, sum(spend) AS total_spend,
       sum(impressions) AS total_impressions, sum(clicks) AS total_clicks,
       round(CAST(sum(spend) AS DOUBLE) / nullif(sum(clicks), 0), 2) AS cpc,
       round(100.0 * sum(clicks) / nullif(sum(impressions), 0), 2) AS ctr
FROM mart GROUP BY country_code
ORDER BY total_spend DESC NULLS LAST, country_code ASC NULLS LAST LIMIT 10
