SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM corpus_lines)) / (1 + count(*))) + 1 AS idf
FROM free_texts JOIN text_terms USING (text)
WHERE source = 'corpus'
GROUP BY 1
