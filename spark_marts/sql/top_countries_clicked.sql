-- Countries by spend over rows with clicks.
WITH mart AS (@marketing_mart)

SELECT country_code, country_name, sum(spend) AS total_spend, sum(clicks) AS total_clicks,
       CAST(sum(spend) AS DOUBLE) / sum(clicks) AS blended_cpc
FROM mart WHERE clicks > 0 GROUP BY ALL
ORDER BY total_spend DESC NULLS LAST, country_code ASC NULLS LAST, country_name ASC NULLS LAST
LIMIT 10
