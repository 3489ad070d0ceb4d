WITH mart AS (@marketing_mart), sums AS (
  SELECT 'total' AS level, date_trunc('month', date)::DATE AS month_start, NULL AS ad_network, NULL AS country_code, NULL AS state_name, NULL AS state_type,
         sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
  FROM mart GROUP BY date_trunc('month', date)
  UNION ALL
  SELECT 'total' AS level, NULL::DATE AS month_start, NULL AS ad_network, NULL AS country_code, NULL AS state_name, NULL AS state_type,
         sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
  FROM mart HAVING count(*) > 0
  UNION ALL
  SELECT 'network' AS level, date_trunc('month', date)::DATE AS month_start, ad_network, NULL AS country_code, NULL AS state_name, NULL AS state_type,
         sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
  FROM mart GROUP BY date_trunc('month', date), ad_network
  UNION ALL
  SELECT 'network' AS level, NULL::DATE AS month_start, ad_network, NULL AS country_code, NULL AS state_name, NULL AS state_type,
         sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
  FROM mart GROUP BY ad_network
  UNION ALL
  SELECT 'country' AS level, date_trunc('month', date)::DATE AS month_start, ad_network, country_code, NULL AS state_name, NULL AS state_type,
         sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
  FROM mart GROUP BY date_trunc('month', date), ad_network, country_code
  UNION ALL
  SELECT 'country' AS level, NULL::DATE AS month_start, ad_network, country_code, NULL AS state_name, NULL AS state_type,
         sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
  FROM mart GROUP BY ad_network, country_code
  UNION ALL
  SELECT 'place' AS level, date_trunc('month', date)::DATE AS month_start, ad_network, country_code, state_name, state_type,
         sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
  FROM mart GROUP BY date_trunc('month', date), ad_network, country_code, state_name, state_type
  UNION ALL
  SELECT 'place' AS level, NULL::DATE AS month_start, ad_network, country_code, state_name, state_type,
         sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
  FROM mart GROUP BY ad_network, country_code, state_name, state_type
)
SELECT *, CASE WHEN clicks > 0 THEN spend::DOUBLE / clicks ELSE 0 END AS cpc,
       CASE WHEN impressions > 0 THEN 100.0 * clicks / impressions ELSE 0 END AS ctr
FROM sums
