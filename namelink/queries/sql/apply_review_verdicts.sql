WITH votes AS (
    SELECT patent_company, replace(industry_company, ' ', '') AS industry_company, is_same FROM reviewed_pairs
), verdicts AS (
    SELECT patent_company, industry_company, count(*) FILTER (is_same) > count(*) FILTER (NOT is_same) AS verdict
    FROM votes
    WHERE patent_company IN (SELECT company_name FROM assignee_names)
        AND industry_company IN (SELECT company_name FROM registry_names)
    GROUP BY 1, 2
    HAVING count(*) FILTER (is_same) != count(*) FILTER (NOT is_same)
)
SELECT patent_company, industry_company, sim,
    CASE WHEN verdict THEN 'confirmed' WHEN NOT verdict THEN 'vetoed' ELSE 'automatic' END AS link_status
FROM link_assignees LEFT JOIN verdicts USING (patent_company, industry_company)
UNION ALL
SELECT patent_company, industry_company, round(coalesce(sum(a.weight * b.weight), 0), 6), 'added'
FROM (SELECT * FROM verdicts ANTI JOIN link_assignees USING (patent_company, industry_company) WHERE verdict)
LEFT JOIN name_weights a ON a.name = patent_company
LEFT JOIN name_weights b ON b.name = industry_company AND b.term = a.term
GROUP BY 1, 2
