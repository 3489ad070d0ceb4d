-- Mart rows with a negative metric.
WITH mart AS (@marketing_mart)

SELECT date, ad_network, campaign_id, spend, impressions, clicks FROM mart
WHERE spend < 0 OR impressions < 0 OR clicks < 0
