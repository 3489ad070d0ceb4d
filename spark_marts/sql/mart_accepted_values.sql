-- Mart values outside their accepted lists.
WITH mart AS (@marketing_mart)

SELECT 'ad_network' AS "column", ad_network AS value, count(*) AS n FROM mart
WHERE ad_network IS NOT NULL AND ad_network NOT IN ('ad_network_1', 'ad_network_2') GROUP BY ALL
UNION ALL
SELECT 'geo_granularity', geo_granularity, count(*) FROM mart
WHERE geo_granularity IS NOT NULL AND geo_granularity NOT IN ('country', 'state') GROUP BY ALL
