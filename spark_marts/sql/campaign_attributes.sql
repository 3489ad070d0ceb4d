-- Attributes parsed from distinct network 2 campaign names.
WITH n AS (
    SELECT DISTINCT campaign_name, string_split(campaign_name, '_') AS p
    FROM network2_report WHERE campaign_name IS NOT NULL
),
f AS (
    SELECT campaign_name, p,
           len(p) = 6 AND regexp_full_match(p[3], '[A-Z][A-Z]') AS conforms
    FROM n
)
SELECT campaign_name, conforms,
       CASE WHEN conforms THEN p[1] END AS prefix, CASE WHEN conforms THEN p[2] END AS platform,
       CASE WHEN conforms THEN p[3] END AS country_code,
       CASE WHEN conforms THEN p[4] END AS audience,
       CASE WHEN conforms THEN p[5] END AS match_type,
       CASE WHEN conforms THEN p[6] END AS bid_type
FROM f
