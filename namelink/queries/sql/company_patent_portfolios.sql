WITH main_classes AS (
    SELECT company_id, tech_class AS main_class
    FROM attribute_patents JOIN patent_base_info USING (patent_id)
    WHERE tech_class IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(DISTINCT patent_id) DESC, tech_class) = 1
), spellings AS (SELECT company_id, count(*) AS n_spellings FROM best_match GROUP BY 1)
SELECT company_id, company_name, count(*) AS n_patents, sum(credit) AS patent_credit, n_spellings,
    min(patent_year) AS first_year, max(patent_year) AS last_year, main_class
FROM attribute_patents
JOIN registry_names USING (company_id)
JOIN spellings USING (company_id)
LEFT JOIN main_classes USING (company_id)
GROUP BY ALL
