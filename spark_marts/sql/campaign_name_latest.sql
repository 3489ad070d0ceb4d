-- Each campaign's newest name (ties: largest name).
SELECT campaign_id, update_date, name AS campaign_name FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id
                                 ORDER BY update_date DESC, name DESC NULLS LAST) AS rn
    FROM campaign_updates WHERE update_date IS NOT NULL) WHERE rn = 1
