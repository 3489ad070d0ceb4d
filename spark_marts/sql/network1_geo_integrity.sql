-- Network 1 rows lacking a country code or name.
WITH mart AS (@marketing_mart)

SELECT date, ad_network, campaign_id, country_code, country_name FROM mart
WHERE ad_network = 'ad_network_1' AND (country_code IS NULL OR country_name IS NULL)
