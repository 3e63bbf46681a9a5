WITH truth AS (
    SELECT DISTINCT patent_company AS name_a, replace(industry_company, ' ', '') AS name_b
    FROM judged_pairs
    WHERE verdict AND patent_company != '' AND name_b IN (SELECT company_name FROM registry_names)
), searched AS (
    SELECT truth.name_a IS NOT NULL AS is_true, clash IS NULL AS linked,
        row_number() OVER (PARTITION BY name_a ORDER BY sim DESC, name_b) <= 10 AS near,
        row_number() OVER (PARTITION BY name_a, clash IS NULL ORDER BY sim DESC, name_b) = 1 AS leads
    FROM similar_names LEFT JOIN truth USING (name_a, name_b)
    WHERE name_a IN (SELECT name_a FROM truth) AND name_b IN (SELECT company_name FROM registry_names)
), staged AS (
    SELECT is_true,
        unnest(['cosine_threshold_join', 'nearest_registry_names', 'match_feature_tables', 'link_assignees', 'best_match'])
            AS stage,
        unnest([near IS NOT NULL, near, near AND linked, linked, linked AND leads]) AS kept
    FROM (SELECT * FROM searched UNION ALL SELECT NULL, NULL, NULL, NULL)
)
SELECT stage, count(*) FILTER (kept) AS n_returned, count(*) FILTER (kept AND is_true) AS n_found,
    (SELECT count(*) FROM truth) AS n_true, n_found / nullif((SELECT count(*) FROM truth), 0) AS pair_recall
FROM staged
GROUP BY 1
