WITH totals AS (
  SELECT date, campaign_id, country_id, sum(spend)::DOUBLE AS total FROM country_report
  WHERE spend IS NOT NULL GROUP BY ALL
), places AS (
  SELECT date, campaign_id, country_id, state_id, sum(spend)::DOUBLE AS d FROM detailed_report
  WHERE spend IS NOT NULL GROUP BY ALL
), by_campaign AS (
  SELECT campaign_id, country_id, state_id, round(sum(d), 2) AS c FROM places GROUP BY ALL HAVING round(sum(d), 2) > 0
), by_country AS (
  SELECT country_id, state_id, round(sum(d), 2) AS k FROM places GROUP BY ALL HAVING round(sum(d), 2) > 0
), candidates AS (
  SELECT t.*, p.state_id, d AS weight, 1 AS level FROM totals t JOIN places p USING (date, campaign_id, country_id) WHERE d > 0
  UNION ALL
  SELECT t.*, state_id, c, 2 FROM totals t JOIN by_campaign USING (campaign_id, country_id)
  UNION ALL
  SELECT t.*, state_id, k, 3 FROM totals t JOIN by_country USING (country_id)
  UNION ALL
  SELECT t.*, NULL, 1, 4 FROM totals t
), best AS (
  SELECT * FROM candidates QUALIFY level = min(level) OVER (PARTITION BY date, campaign_id, country_id)
)
SELECT date, campaign_id, country_id, state_id,
       total * weight / sum(weight) OVER (PARTITION BY date, campaign_id, country_id) AS spend,
       ['day', 'campaign', 'country', 'none'][level] AS basis
FROM best
UNION ALL
SELECT date, campaign_id, country_id, state_id, d, 'reported' FROM places ANTI JOIN totals USING (date, campaign_id, country_id)
