-- Both networks side by side per country.
WITH mart AS (@marketing_mart)

, g AS (
    SELECT country_code, ad_network, sum(spend) AS total_spend,
           round(100.0 * sum(clicks) / nullif(sum(impressions), 0), 2) AS ctr
    FROM mart GROUP BY ALL
),
p AS (
    SELECT country_code,
           max(CASE WHEN ad_network = 'ad_network_1' THEN total_spend END) AS network_1_spend,
           max(CASE WHEN ad_network = 'ad_network_2' THEN total_spend END) AS network_2_spend,
           max(CASE WHEN ad_network = 'ad_network_1' THEN ctr END) AS network_1_ctr,
           max(CASE WHEN ad_network = 'ad_network_2' THEN ctr END) AS network_2_ctr
    FROM g GROUP BY country_code
)
SELECT * FROM p WHERE network_1_spend IS NOT NULL AND network_2_spend IS NOT NULL
ORDER BY network_1_spend + network_2_spend DESC
