-- Twenty named places of network 1 with the most spend.
WITH mart AS (@marketing_mart)

SELECT country_code, state_name, state_type, count(DISTINCT campaign_id) AS num_campaigns,
       sum(spend) AS total_spend, sum(clicks) AS total_clicks,
       round(100.0 * sum(clicks) / nullif(sum(impressions), 0), 2) AS ctr
FROM mart WHERE geo_granularity = 'state' AND state_name IS NOT NULL
GROUP BY ALL
ORDER BY total_spend DESC NULLS LAST, country_code ASC NULLS LAST, state_name ASC NULLS LAST,
         state_type ASC NULLS LAST
LIMIT 20
