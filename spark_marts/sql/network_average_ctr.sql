-- Totals and mean row ctr per network.
WITH mart AS (@marketing_mart)

SELECT ad_network, sum(spend) AS total_spend, sum(impressions) AS total_impressions,
       sum(clicks) AS total_clicks, avg(ctr) AS avg_ctr
FROM mart GROUP BY ad_network
