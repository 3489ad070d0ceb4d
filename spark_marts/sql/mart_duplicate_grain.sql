-- Mart grains held by more than one row.
WITH mart AS (@marketing_mart)

SELECT date, ad_network, campaign_id, country_code, coalesce(state_name, 'NO_STATE') AS state_name,
       count(*) AS record_count
FROM mart GROUP BY ALL HAVING count(*) > 1
