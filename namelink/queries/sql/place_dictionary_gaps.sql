SELECT *, count(*) AS n_records
FROM (
    SELECT 'no_province' AS problem, city AS place_name FROM extract_places
    WHERE city NOT IN (SELECT map_key FROM gazetteer WHERE map_name = 'city_province_map' AND map_value != '')
    UNION ALL
    SELECT 'no_parent', district FROM extract_places WHERE district NOT IN (SELECT district FROM district_index)
    UNION ALL
    SELECT 'several_parents', district
    FROM extract_places
    WHERE district IN (SELECT district FROM district_index WHERE n_parents > 1)
)
WHERE place_name != ''
GROUP BY 1, 2
