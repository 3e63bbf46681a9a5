SELECT id AS company_id, term, term_count,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY id)) AS weight
FROM free_texts JOIN text_terms USING (text) JOIN train_tfidf_model USING (term)
WHERE source = 'scope'
