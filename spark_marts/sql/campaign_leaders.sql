-- Top campaigns by spend and by ctr.
WITH mart AS (@marketing_mart)

, g AS (
    SELECT campaign_id, campaign_name, ad_network, sum(spend) AS total_spend,
           sum(clicks) AS total_clicks,
           round(100.0 * sum(clicks) / nullif(sum(impressions), 0), 2) AS ctr
    FROM mart GROUP BY ALL HAVING sum(spend) > 100
),
s AS (SELECT * FROM g ORDER BY total_spend DESC NULLS LAST, campaign_id, campaign_name NULLS LAST,
      ad_network LIMIT 5),
c AS (SELECT * FROM g WHERE total_clicks > 50
      ORDER BY ctr DESC NULLS LAST, campaign_id, campaign_name NULLS LAST, ad_network LIMIT 5)
SELECT 'Top by Spend' AS category, campaign_id, campaign_name, ad_network, total_spend,
       total_clicks, ctr FROM s
UNION ALL
SELECT 'Top by CTR', campaign_id, campaign_name, ad_network, total_spend, total_clicks, ctr FROM c
