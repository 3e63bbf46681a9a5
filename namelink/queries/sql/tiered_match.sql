WITH found AS (
    SELECT a.company_name AS patent_company, 1 AS strength, 'exact' AS tier, r.company_name AS industry_company,
        1::BIGINT AS n_candidates
    FROM assignee_names a JOIN registry_names r ON r.company_name = replace(a.company_name, ' ', '')
    UNION ALL
    SELECT a.name, 2, 'normalized', min(r.name), count(*)
    FROM normal_forms a JOIN normal_forms r USING (form)
    WHERE form != '' AND a.name IN (SELECT company_name FROM assignee_names)
        AND r.name IN (SELECT company_name FROM registry_names)
    GROUP BY 1
    UNION ALL
    SELECT patent_company, 3, if(n_links > 0, 'similar', 'none'), industry_company, n_links FROM best_match
)
SELECT * EXCLUDE (strength) FROM found QUALIFY row_number() OVER (PARTITION BY patent_company ORDER BY strength) = 1
