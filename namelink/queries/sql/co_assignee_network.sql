WITH holders AS (
    SELECT DISTINCT patent_id, chr_assignee, company_id FROM mentions JOIN best_match USING (patent_company)
)
SELECT a.company_id AS company_a, b.company_id AS company_b, count(DISTINCT patent_id) AS n_patents
FROM holders a JOIN holders b USING (patent_id, chr_assignee)
WHERE a.company_id < b.company_id
GROUP BY 1, 2
