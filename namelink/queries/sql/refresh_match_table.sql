SELECT name_a AS patent_company, name_b AS industry_company, sim,
    CASE WHEN earlier AND later THEN 'kept' WHEN later THEN 'added' ELSE 'removed' END AS link_status
FROM (
    SELECT *, name_b IN (SELECT company_name FROM registry_names) AS earlier,
        name_b IN (SELECT company_name FROM merge_registry_changes) AS later
    FROM similar_names
    WHERE clash IS NULL AND name_a IN (SELECT company_name FROM assignee_names)
)
WHERE earlier OR later
