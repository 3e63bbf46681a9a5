SELECT *, count(*) OVER (PARTITION BY district) AS n_parents
FROM (
    SELECT DISTINCT unnest(districts) AS district, split_part(map_key, '_', 1) AS province,
        split_part(map_key, '_', 2) AS city
    FROM gazetteer
    WHERE map_name = 'province_city_district' AND regexp_full_match(map_key, '[^_]+_[^_]+')
)
WHERE district != ''
