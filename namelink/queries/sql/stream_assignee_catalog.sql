SELECT name AS company_name, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(DISTINCT patent_id) AS n_patents, province, city, district, core
FROM mentions JOIN name_fields ON name = patent_company
GROUP BY ALL
