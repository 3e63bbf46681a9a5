SELECT name_a AS patent_company, name_b AS industry_company, round(cosine, 2) AS sim
FROM similar_names
JOIN listed_names a ON a.name = name_a AND a.list_name = 'assignee'
JOIN listed_names b ON b.name = name_b AND b.list_name = 'registry'
WHERE clash IS NULL
