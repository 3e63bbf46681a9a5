WITH companies AS (
    SELECT entity_name, count(DISTINCT company_id) AS n
    FROM entity_clusters LEFT JOIN registry_name_history USING (company_name)
    GROUP BY 1
), filings AS (
    SELECT entity_name, count(DISTINCT patent_id) AS n
    FROM entity_clusters LEFT JOIN mentions ON patent_company = company_name
    GROUP BY 1
)
SELECT entity_name, first(company_name ORDER BY coalesce(a.n_patents, 0) DESC, company_name) AS preferred_name, n_names,
    companies.n AS n_companies, filings.n AS n_patents, count(DISTINCT nullif(city, '')) AS n_cities
FROM entity_clusters JOIN name_fields ON name = company_name LEFT JOIN assignee_names a USING (company_name)
JOIN companies USING (entity_name) JOIN filings USING (entity_name)
GROUP BY entity_name, n_names, companies.n, filings.n
