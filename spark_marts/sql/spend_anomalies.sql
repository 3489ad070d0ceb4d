WITH daily AS (
  SELECT 'ad_network_1' AS ad_network, campaign_id, date, sum(spend) AS spend
  FROM country_report WHERE spend IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'ad_network_2', id, date, sum(spend) FROM network2_report WHERE spend IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT d.ad_network, d.campaign_id, d.date, d.spend, (100 * b.spend)::BIGINT AS cents
  FROM daily d JOIN daily b ON b.ad_network = d.ad_network AND b.campaign_id = d.campaign_id
   AND b.date BETWEEN d.date - 28 AND d.date - 1
), centred AS (
  SELECT *, median(cents) OVER (PARTITION BY ad_network, campaign_id, date) AS middle FROM pairs
), judged AS (
  SELECT ad_network, campaign_id, date, spend, middle, median(abs(cents - middle)) AS spread, count(*) AS n
  FROM centred GROUP BY ALL
)
SELECT ad_network, campaign_id, date, spend, middle / 100 AS median, spread / 100 AS spread, n::INT AS baseline_days
FROM judged WHERE n >= 7 AND abs(100 * spend::DOUBLE - middle) > 8 * spread + 1e-6
