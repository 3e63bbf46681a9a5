SELECT owner_id, count(DISTINCT company_id) AS n_companies, count(DISTINCT patent_id) AS n_patents,
    count(*) FILTER (company_id = owner_id) AS n_own_patents, sum(credit) AS patent_credit
FROM (
    SELECT *, coalesce(final_id, company_id) AS owner_id
    FROM attribute_patents LEFT JOIN merger_successors USING (company_id)
)
GROUP BY 1
