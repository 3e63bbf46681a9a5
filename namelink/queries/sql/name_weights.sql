SELECT name, term, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY name)) AS weight
FROM normal_forms JOIN text_terms ON text = form JOIN train_tfidf_model USING (term)
