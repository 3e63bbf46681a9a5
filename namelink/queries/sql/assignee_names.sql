SELECT patent_company AS company_name, count(DISTINCT patent_id) AS n_patents
FROM mentions
GROUP BY 1
