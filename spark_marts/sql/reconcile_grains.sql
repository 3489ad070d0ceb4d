-- Country totals against summed states per (date, campaign, country).
WITH c AS (
    SELECT date, campaign_id, country_id, sum(spend) AS spend, sum(impressions) AS impressions,
           sum(clicks) AS clicks
    FROM country_report GROUP BY ALL
),
s AS (
    SELECT date, campaign_id, country_id, count(DISTINCT state_id) AS n_states,
           sum(spend) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks
    FROM detailed_report GROUP BY ALL
)
SELECT date, campaign_id, country_id, coalesce(s.n_states, 0) AS n_states,
       c.spend AS country_spend, s.spend AS state_spend, c.spend - s.spend AS spend_diff,
       c.impressions AS country_impressions, s.impressions AS state_impressions,
       c.impressions - s.impressions AS impressions_diff,
       c.clicks AS country_clicks, s.clicks AS state_clicks, c.clicks - s.clicks AS clicks_diff
FROM c FULL OUTER JOIN s USING (date, campaign_id, country_id)
