WITH ranked AS (
    SELECT patent_company, first(industry_company ORDER BY sim DESC, industry_company) AS industry_company,
        list(sim ORDER BY sim DESC) AS sims
    FROM link_assignees
    GROUP BY 1
)
SELECT a.company_name AS patent_company, industry_company, company_id,
    sims[1] AS sim, sims[2] AS runner_up_sim, coalesce(len(sims), 0) AS n_links
FROM assignee_names a
LEFT JOIN ranked ON ranked.patent_company = a.company_name
LEFT JOIN registry_names r ON r.company_name = industry_company
