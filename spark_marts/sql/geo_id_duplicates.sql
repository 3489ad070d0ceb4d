-- Location ids held by two or more rows.
SELECT id, count(*) AS n FROM geo_dictionary WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
