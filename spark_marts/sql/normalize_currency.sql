-- Ad report rows with spend in US dollars, at the last quote on or before the day.
WITH quotes AS (
    SELECT currency, rate_date, max_by(usd_rate, published_at) AS rate
    FROM exchange_rates WHERE usd_rate IS NOT NULL GROUP BY ALL
),
billed AS (
    SELECT n.*, c.currency FROM (@network2_with_geo) n
    LEFT JOIN (SELECT DISTINCT id, currency FROM network2_currencies) c ON c.id = n.campaign_id
)
SELECT 'ad_network_1' AS ad_network, 'country_report' AS report, date, campaign_id, country_id,
       NULL AS country_code, 'USD' AS currency, spend, spend AS usd_spend, impressions, clicks
FROM country_report
UNION ALL
SELECT 'ad_network_1', 'detailed_report', date, campaign_id, country_id, NULL, 'USD', spend, spend,
       impressions, clicks
FROM detailed_report
UNION ALL
SELECT 'ad_network_2', 'network2_report', b.date, b.campaign_id, NULL, b.country_code, b.currency, b.spend,
       CASE WHEN b.currency = 'USD' THEN b.spend ELSE CAST(b.spend * q.rate AS DECIMAL(18, 2)) END,
       b.impressions, b.clicks
FROM billed b ASOF LEFT JOIN quotes q ON q.currency = b.currency AND q.rate_date <= b.date
