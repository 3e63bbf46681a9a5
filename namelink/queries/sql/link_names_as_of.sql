WITH publications AS (
    SELECT DISTINCT patent_id, published_at, patent_company FROM mentions WHERE published_at IS NOT NULL
),
candidates AS (SELECT * FROM similar_names JOIN registry_name_history ON company_name = name_b WHERE clash IS NULL)
SELECT patent_id, published_at, patent_company, company_id, company_name AS industry_company, sim
FROM publications LEFT JOIN candidates
    ON name_a = patent_company AND coalesce(valid_from <= published_at, true)
    AND coalesce(valid_to > published_at, true)
QUALIFY row_number() OVER (
    PARTITION BY patent_id, published_at, patent_company ORDER BY sim DESC, company_name, company_id
) = 1
