WITH old AS (SELECT DISTINCT id, country_code, name, location_type FROM geo_dictionary),
     new AS (SELECT DISTINCT id, country_code, name, location_type FROM geo_dictionary_new)
SELECT *, 1 AS valid_from, 1 AS valid_to FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
UNION ALL
SELECT *, 1, NULL FROM (SELECT * FROM old INTERSECT SELECT * FROM new)
UNION ALL
SELECT *, 2, NULL FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
