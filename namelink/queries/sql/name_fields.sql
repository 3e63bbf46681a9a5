-- The seven fields of every name, with missing places inferred.
WITH completed AS (
    SELECT p.*,
        (
            SELECT max(map_value)
            FROM gazetteer
            WHERE map_name = 'city_province_map' AND map_key = p.city AND map_value != ''
        ) AS of_city,
        (
            SELECT min([i.province, i.city])
            FROM district_index i
            WHERE p.city = '' AND i.district = p.district
                AND if(p.province = '', i.n_parents = 1, i.province = p.province)
        ) AS parent
    FROM stem_parts p
)
SELECT name,
    CASE WHEN c.province != '' THEN c.province WHEN c.city != '' THEN coalesce(of_city, c.city)
        ELSE coalesce(parent[1], '') END AS province,
    coalesce(parent[2], c.city) AS city,
    district, brand, trade, suffix, core
FROM name_stems JOIN completed c USING (stem)
