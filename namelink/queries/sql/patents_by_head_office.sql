SELECT owner_id, count(DISTINCT company_id) AS n_companies, count(DISTINCT patent_id) AS n_patents,
    count(*) FILTER (company_id = owner_id) AS n_own_patents, sum(credit) AS patent_credit
FROM (
    SELECT *, coalesce(parent_id, company_id) AS owner_id
    FROM attribute_patents
    JOIN registry_names USING (company_id)
    LEFT JOIN link_branches_to_parents ON branch_name = company_name
)
GROUP BY 1
