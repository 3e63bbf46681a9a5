WITH leads AS (
    SELECT patent_id, published_at, arg_min(patent_company, piece_no) AS name FROM mentions GROUP BY 1, 2, chr_assignee
),
publications AS (
    SELECT patent_id, published_at, lag(min(name)) OVER (PARTITION BY patent_id ORDER BY published_at) AS old_name,
        min(name) AS new_name
    FROM leads
    WHERE published_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
    CASE WHEN EXISTS (
             SELECT 1 FROM similar_names WHERE name_a = old_name AND name_b = new_name AND clash IS NULL
         ) THEN 'respelled'
         WHEN EXISTS (
             SELECT 1 FROM registry_name_history a JOIN registry_name_history b USING (company_id)
             WHERE a.company_name = replace(old_name, ' ', '') AND b.company_name = replace(new_name, ' ', '')
         ) THEN 'renamed'
         ELSE 'transferred' END AS change_kind
FROM publications
WHERE old_name != new_name
