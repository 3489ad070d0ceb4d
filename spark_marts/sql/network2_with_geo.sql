-- Network 2 conformed, country code from the campaign name.
SELECT date, id AS campaign_id, campaign_name,
       regexp_extract(campaign_name, '_([A-Z]{2})_', 1) AS country_code,
       CAST(NULL AS VARCHAR) AS state_name, CAST(NULL AS VARCHAR) AS state_type,
       'country' AS geo_granularity, spend, impressions, clicks, 'ad_network_2' AS ad_network
FROM network2_report
