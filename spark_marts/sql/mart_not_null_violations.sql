-- Mart rows breaking a not-null rule.
WITH mart AS (@marketing_mart)

SELECT * FROM mart
WHERE date IS NULL OR ad_network IS NULL OR campaign_id IS NULL OR country_code IS NULL
   OR spend IS NULL OR impressions IS NULL OR clicks IS NULL
