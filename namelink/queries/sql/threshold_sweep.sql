SELECT threshold_pct::INTEGER AS threshold_pct, count(sim) AS n_pairs,
    count(DISTINCT patent_company) AS n_assignees, count(DISTINCT industry_company) AS n_registry_names,
    count(DISTINCT patent_company) / (SELECT nullif(count(*), 0) FROM assignee_names) AS coverage
FROM range(30, 91, 10) thresholds(threshold_pct)
LEFT JOIN close_pairs ON clash IS NULL AND round(cosine, 9) > threshold_pct / 100
GROUP BY 1
