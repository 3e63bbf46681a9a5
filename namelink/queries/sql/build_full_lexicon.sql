-- Gather the words, find the step from each position of each text, walk the steps, and count the words walked over.
WITH annotated AS (
    SELECT unnest(spans, recursive := true)
    FROM tagged_names
    WHERE array_to_string(list_transform(spans, lambda span: span.word), '') = company_name
        AND len(spans) = len(list_filter(spans, lambda span: span.word IS NOT NULL
            AND span.word_role IN ('province', 'city', 'district', 'brand', 'trade', 'suffix', 'other')))
), words AS MATERIALIZED (
    SELECT word, origin, freq, tag
    FROM (
        SELECT word, 'lexicon' AS origin, freq, tag, 1 AS precedence, 0 AS n_votes FROM load_lexicon
        UNION ALL SELECT word, 'tagged', NULL, word_role, 2, count(*) FROM annotated GROUP BY word, word_role
        UNION ALL SELECT term, 'corpus', NULL, NULL, 3, 0 FROM train_tfidf_model
    )
    WHERE origin = 'lexicon' OR regexp_full_match(word, '[一-鿿]{2,}')
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY precedence, n_votes DESC, tag) = 1
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, text, sum(in_corpus) AS n_corpus, sum(1 - in_corpus) AS n_registry
    FROM (
        SELECT line_text AS text, 1 AS in_corpus FROM corpus_lines
        UNION ALL SELECT unnest([company_name, business_scope]), 0 FROM industry_company_info
    )
    GROUP BY text
), positions AS MATERIALIZED (
    SELECT id, text, unnest(range(1, length(text) + 1)) AS start FROM texts
), longest AS (
    SELECT id, start, max(word) AS word
    FROM (
        SELECT id, start, substr(text, start, size) AS word
        FROM positions, (SELECT DISTINCT length(word) AS size FROM words)
    )
    JOIN words USING (word)
    GROUP BY 1, 2
), steps AS MATERIALIZED (
    SELECT id, start, word, length(coalesce(word, regexp_extract(text[start:], '(?s)[A-Za-z0-9]+|.'))) AS size
    FROM positions LEFT JOIN longest USING (id, start)
), walks AS (
    SELECT id, unnest(list_reduce(
        list([start, start + size] ORDER BY start),
        lambda walked, step: if(walked[-1] = step[1], list_append(walked, step[2]), walked)
    )) AS start
    FROM steps
    GROUP BY id
), uses AS (
    SELECT word, sum(n_corpus) AS n_corpus, sum(n_registry) AS n_registry
    FROM walks JOIN steps USING (id, start) JOIN texts USING (id)
    GROUP BY 1
)
SELECT word, origin, coalesce(freq, 1 + coalesce(n_corpus, 0))::BIGINT AS freq, tag,
    coalesce(n_registry, 0)::BIGINT AS n_registry_uses
FROM words LEFT JOIN uses USING (word)
