-- Rows and spend per network and granularity.
WITH mart AS (@marketing_mart)

, g AS (SELECT ad_network, geo_granularity, count(*) AS num_records, sum(spend) AS total_spend
        FROM mart GROUP BY ALL)
SELECT ad_network, geo_granularity, num_records, total_spend,
       round(100.0 * num_records / sum(num_records) OVER (PARTITION BY ad_network), 2) AS pct_records,
       round(100.0 * CAST(total_spend AS DOUBLE)
             / nullif(CAST(sum(total_spend) OVER (PARTITION BY ad_network) AS DOUBLE), 0), 2) AS pct_spend
FROM g ORDER BY ad_network, geo_granularity
