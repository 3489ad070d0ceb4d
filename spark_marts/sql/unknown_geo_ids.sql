-- Report rows whose country or state id is missing from the dictionary.
WITH ids AS (
    SELECT 'country_report' AS feed, 'country' AS role, country_id AS location_id, date, campaign_id
    FROM country_report
    UNION ALL
    SELECT 'detailed_report', 'country', country_id, date, campaign_id FROM detailed_report
    UNION ALL
    SELECT 'detailed_report', 'state', state_id, date, campaign_id FROM detailed_report
)
SELECT feed, role, location_id, date, campaign_id FROM ids
WHERE NOT EXISTS (SELECT 1 FROM geo_dictionary g WHERE g.id = ids.location_id)
