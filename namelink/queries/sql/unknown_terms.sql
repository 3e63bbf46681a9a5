SELECT term, count(*) FILTER (side = 'registry') AS n_registry_names,
    count(*) FILTER (side = 'assignee') AS n_assignee_names,
    min(name) AS example_name
FROM parsed_sides JOIN normal_forms USING (name) JOIN text_terms ON text = form
WHERE term NOT IN (SELECT term FROM train_tfidf_model)
GROUP BY 1
