-- Spend and mean row ctr per named place.
WITH mart AS (@marketing_mart)

SELECT country_code, state_name, geo_granularity, sum(spend) AS total_spend, avg(ctr) AS avg_ctr
FROM mart WHERE state_name IS NOT NULL GROUP BY ALL ORDER BY total_spend DESC NULLS LAST
