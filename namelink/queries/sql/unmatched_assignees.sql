SELECT company_name AS patent_company,
    CASE WHEN company_name NOT IN (SELECT name FROM name_weights) THEN 'no_known_term'
         WHEN company_name NOT IN (SELECT patent_company FROM close_pairs) THEN 'no_similar_name'
         ELSE 'all_conflict' END AS reason,
    n_patents
FROM assignee_names
WHERE company_name NOT IN (SELECT patent_company FROM link_assignees)
