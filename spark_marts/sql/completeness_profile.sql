-- Five completeness counts.
WITH mart AS (@marketing_mart)

SELECT 'Total Records' AS metric, count(*) AS value FROM mart
UNION ALL SELECT 'Records with State Detail', count(*) FROM mart WHERE state_name IS NOT NULL
UNION ALL SELECT 'Records with Missing Country Name', count(*) FROM mart WHERE country_name IS NULL
UNION ALL SELECT 'Records with Zero Spend', count(*) FROM mart WHERE spend = 0
UNION ALL SELECT 'Records with Zero Impressions', count(*) FROM mart WHERE impressions = 0
