WITH training AS (SELECT * FROM free_texts WHERE source IN ('corpus', 'change'))
SELECT term, count(*) AS df, count(*) FILTER (source = 'change') AS added_df,
    ln((1 + (SELECT count(*) FROM training)) / (1 + count(*))) + 1 AS idf
FROM training JOIN text_terms USING (text)
GROUP BY 1
