-- Location types outside the accepted list.
SELECT location_type, count(*) AS n FROM geo_dictionary
WHERE location_type IS NOT NULL AND location_type NOT IN
      ('Country', 'State', 'City', 'District', 'Postal Code', 'Union Territory', 'Province', 'Region')
GROUP BY location_type
