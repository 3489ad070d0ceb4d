-- Network 2 rows with a null country code.
WITH mart AS (@marketing_mart)

SELECT date, ad_network, campaign_id, campaign_name, country_code FROM mart
WHERE ad_network = 'ad_network_2' AND country_code IS NULL
