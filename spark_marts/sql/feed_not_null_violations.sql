-- Null counts of declared not-null feed columns.
SELECT 'campaign_updates' AS feed, 'campaign_id' AS "column", count(*) FILTER (WHERE campaign_id IS NULL) AS null_rows FROM campaign_updates
UNION ALL SELECT 'geo_dictionary', 'id', count(*) FILTER (WHERE id IS NULL) FROM geo_dictionary
UNION ALL SELECT 'geo_dictionary', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM geo_dictionary
UNION ALL SELECT 'country_report', 'date', count(*) FILTER (WHERE date IS NULL) FROM country_report
UNION ALL SELECT 'country_report', 'campaign_id', count(*) FILTER (WHERE campaign_id IS NULL) FROM country_report
UNION ALL SELECT 'country_report', 'country_id', count(*) FILTER (WHERE country_id IS NULL) FROM country_report
UNION ALL SELECT 'country_report', 'spend', count(*) FILTER (WHERE spend IS NULL) FROM country_report
UNION ALL SELECT 'country_report', 'impressions', count(*) FILTER (WHERE impressions IS NULL) FROM country_report
UNION ALL SELECT 'country_report', 'clicks', count(*) FILTER (WHERE clicks IS NULL) FROM country_report
UNION ALL SELECT 'detailed_report', 'date', count(*) FILTER (WHERE date IS NULL) FROM detailed_report
UNION ALL SELECT 'detailed_report', 'campaign_id', count(*) FILTER (WHERE campaign_id IS NULL) FROM detailed_report
UNION ALL SELECT 'detailed_report', 'country_id', count(*) FILTER (WHERE country_id IS NULL) FROM detailed_report
UNION ALL SELECT 'detailed_report', 'state_id', count(*) FILTER (WHERE state_id IS NULL) FROM detailed_report
UNION ALL SELECT 'detailed_report', 'spend', count(*) FILTER (WHERE spend IS NULL) FROM detailed_report
UNION ALL SELECT 'detailed_report', 'impressions', count(*) FILTER (WHERE impressions IS NULL) FROM detailed_report
UNION ALL SELECT 'detailed_report', 'clicks', count(*) FILTER (WHERE clicks IS NULL) FROM detailed_report
UNION ALL SELECT 'network2_report', 'id', count(*) FILTER (WHERE id IS NULL) FROM network2_report
UNION ALL SELECT 'network2_report', 'campaign_name', count(*) FILTER (WHERE campaign_name IS NULL) FROM network2_report
UNION ALL SELECT 'network2_report', 'date', count(*) FILTER (WHERE date IS NULL) FROM network2_report
UNION ALL SELECT 'network2_report', 'spend', count(*) FILTER (WHERE spend IS NULL) FROM network2_report
UNION ALL SELECT 'network2_report', 'impressions', count(*) FILTER (WHERE impressions IS NULL) FROM network2_report
UNION ALL SELECT 'network2_report', 'clicks', count(*) FILTER (WHERE clicks IS NULL) FROM network2_report
