-- Newest thirty (date, network) rows.
WITH mart AS (@marketing_mart)

SELECT date, ad_network, sum(spend) AS daily_spend, sum(impressions) AS daily_impressions,
       sum(clicks) AS daily_clicks,
       round(100.0 * sum(clicks) / nullif(sum(impressions), 0), 2) AS daily_ctr
FROM mart GROUP BY ALL ORDER BY date DESC, ad_network LIMIT 30
