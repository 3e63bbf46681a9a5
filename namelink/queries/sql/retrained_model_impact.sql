WITH counted AS (
    SELECT *, term_count * (
        ln((1 + (SELECT count(*) FROM parsed_sides)) / (1 + count(*) OVER (PARTITION BY term))) + 1
    ) AS raw
    FROM parsed_sides JOIN normal_forms USING (name) JOIN text_terms ON text = form
), weights AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY side, name)) AS weight FROM counted
), relinked AS (
    SELECT a.name AS patent_company, b.name AS industry_company, round(sum(a.weight * b.weight), 6) AS new_sim
    FROM weights a JOIN weights b USING (term)
    WHERE a.side = 'assignee' AND b.side = 'registry'
        AND (a.core IN ('', b.core) OR b.core = '') AND (a.province IN ('', b.province) OR b.province = '')
        AND (a.city IN ('', b.city) OR b.city = '') AND (a.district IN ('', b.district) OR b.district = '')
    GROUP BY 1, 2
    HAVING round(sum(a.weight * b.weight), 9) > 0.3
)
SELECT patent_company, industry_company,
    CASE WHEN sim IS NULL THEN 'gained' WHEN new_sim IS NULL THEN 'lost' ELSE 'kept' END AS link_status, sim AS old_sim,
        new_sim
FROM link_assignees FULL JOIN relinked USING (patent_company, industry_company)
