-- Mart rows with more clicks than impressions.
WITH mart AS (@marketing_mart)

SELECT date, ad_network, campaign_id, impressions, clicks FROM mart WHERE clicks > impressions
