SELECT patent_company, industry_company, min(review_id) AS review_id,
    count(*) FILTER (is_same) > count(*) FILTER (NOT is_same) AS verdict
FROM reviewed_pairs
WHERE patent_company IS NOT NULL AND industry_company IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (is_same) != count(*) FILTER (NOT is_same)
