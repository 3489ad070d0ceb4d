WITH updates AS (
  SELECT DISTINCT campaign_id, update_date, name FROM campaign_updates WHERE update_date <= DATE '2024-06-30'
), carried AS (
  SELECT DISTINCT name, 'ad_network_1' AS ad_network, campaign_id, unnest(generate_series(update_date, coalesce(
    (SELECT min(n.update_date) FROM updates n WHERE n.campaign_id = u.campaign_id AND n.update_date > u.update_date) - 1,
    DATE '2024-06-30'), INTERVAL 1 DAY))::DATE AS day
  FROM updates u WHERE name IS NOT NULL
  UNION ALL
  SELECT campaign_name, 'ad_network_2', id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE
  FROM network2_report WHERE campaign_name IS NOT NULL GROUP BY campaign_name, id
)
SELECT name, a.ad_network AS ad_network_a, a.campaign_id AS campaign_id_a, b.ad_network AS ad_network_b,
       b.campaign_id AS campaign_id_b, min(day) AS first_day, max(day) AS last_day, count(*) AS days
FROM carried a JOIN carried b USING (name, day)
WHERE (a.ad_network, a.campaign_id) < (b.ad_network, b.campaign_id)
GROUP BY ALL
