WITH bigrams AS (
    SELECT *, count(*) OVER (PARTITION BY side, name) AS n
    FROM (
        SELECT DISTINCT side, name, unnest(list_transform(range(1, length(form)), lambda i: form[i:i + 1])) AS bigram
        FROM parsed_sides JOIN normal_forms USING (name)
    )
)
SELECT a.name AS patent_company, b.name AS industry_company, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM bigrams a JOIN bigrams b USING (bigram)
WHERE a.side = 'assignee' AND b.side = 'registry'
GROUP BY a.name, b.name, a.n, b.n
HAVING 10 * count(*) >= 7 * (a.n + b.n - count(*))
