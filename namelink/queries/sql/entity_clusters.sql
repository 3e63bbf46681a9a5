WITH RECURSIVE joined AS (
    SELECT patent_company AS a, industry_company AS b FROM link_assignees
    UNION SELECT industry_company, patent_company FROM link_assignees
    UNION SELECT x.company_name, y.company_name
    FROM registry_name_history x JOIN registry_name_history y USING (company_id)
), edges AS MATERIALIZED (
    SELECT a, b
    FROM joined JOIN name_fields x ON x.name = a JOIN name_fields y ON y.name = b
    WHERE x.core != '' AND y.core != ''
), reached AS (
    SELECT company_name, company_name AS member
    FROM (SELECT company_name FROM assignee_names UNION SELECT company_name FROM registry_name_history)
    UNION
    SELECT company_name, b FROM reached JOIN edges ON a = member
)
SELECT company_name, min(member) AS entity_name, count(*) AS n_names FROM reached GROUP BY 1
