SELECT core, count(*) FILTER (side = 'registry') AS n_registry_names,
    count(*) FILTER (side = 'assignee') AS n_assignee_names,
    count(DISTINCT city) FILTER (side = 'registry' AND city != '') AS n_cities,
    count(*) FILTER (side = 'registry' AND province = '' AND city = '' AND district = '') AS n_placeless
FROM parsed_sides
GROUP BY 1
HAVING n_registry_names >= 2
