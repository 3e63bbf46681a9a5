SELECT patent_company, industry_company, a.term, coalesce(tag, '') AS tag,
    a.weight * b.weight AS contribution, contribution / cosine AS score_share
FROM close_pairs
JOIN name_weights a ON a.name = patent_company
JOIN name_weights b ON b.name = industry_company AND b.term = a.term
LEFT JOIN load_lexicon ON word = a.term
WHERE clash IS NULL
