-- One network 1 row per (date, campaign, country), state rows first.
WITH facts AS (
    SELECT date, campaign_id, country_id, state_id, spend, impressions, clicks,
           'state' AS report_granularity
    FROM detailed_report
    UNION ALL
    SELECT date, campaign_id, country_id, CAST(NULL AS BIGINT), spend, impressions, clicks,
           'country'
    FROM country_report
)
SELECT date, campaign_id, country_id, state_id, spend, impressions, clicks, report_granularity
FROM (SELECT *, row_number() OVER (PARTITION BY date, campaign_id, country_id
                                   ORDER BY report_granularity <> 'state', state_id IS NULL, state_id, spend IS NULL, spend,
                                              impressions IS NULL, impressions, clicks IS NULL, clicks) AS rn FROM facts)
WHERE rn = 1
