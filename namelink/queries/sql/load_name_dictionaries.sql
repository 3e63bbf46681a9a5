SELECT map_name, map_key, entry_pos::INTEGER AS entry_pos, entry_value
FROM (
    SELECT map_name, map_key, 1 AS entry_pos, map_value AS entry_value
    FROM gazetteer WHERE map_name IN ('province', 'city', 'district', 'city_province_map')
    UNION ALL
    SELECT map_name, map_key, generate_subscripts(districts, 1), unnest(districts)
    FROM gazetteer WHERE map_name = 'province_city_district'
    UNION ALL
    SELECT 'suffix', '', row_number() OVER (ORDER BY list_pos), suffix FROM legal_suffixes
)
WHERE entry_value != ''
