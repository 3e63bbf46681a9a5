-- Every text cut by longest match: find the step from each position, walk the steps, and join unknown Han runs.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, text
    FROM (
        SELECT text FROM free_texts
        UNION SELECT form FROM normal_forms
        UNION SELECT stem FROM name_stems
        UNION SELECT company_name FROM industry_company_info
    )
), positions AS MATERIALIZED (
    SELECT id, text, unnest(range(1, length(text) + 1)) AS start FROM texts
), longest AS (
    SELECT id, start, max(word) AS word, arg_max(coalesce(tag, ''), word) AS tag
    FROM (
        SELECT id, start, substr(text, start, size) AS word
        FROM positions, (SELECT DISTINCT length(word) AS size FROM load_lexicon)
    )
    JOIN load_lexicon USING (word)
    GROUP BY 1, 2
), steps AS MATERIALIZED (
    SELECT id, start, coalesce(word, regexp_extract(text[start:], '(?s)[A-Za-z0-9]+|.')) AS piece,
        coalesce(tag, '') AS tag,
        word IS NULL AND text[start] BETWEEN '一' AND '鿿' AS unknown_han
    FROM positions LEFT JOIN longest USING (id, start)
), walks AS (
    SELECT id, unnest(list_reduce(
        list([start, start + length(piece)] ORDER BY start),
        lambda walked, step: if(walked[-1] = step[1], list_append(walked, step[2]), walked)
    )) AS start
    FROM steps
    GROUP BY id
), opened AS (
    SELECT *, NOT (unknown_han AND lag(unknown_han, 1, false) OVER (PARTITION BY id ORDER BY start)) AS opens_token
    FROM walks JOIN steps USING (id, start)
), numbered AS (
    SELECT *, sum(opens_token::INTEGER) OVER (PARTITION BY id ORDER BY start)::INTEGER AS token_no FROM opened
)
SELECT text, token_no, string_agg(piece, '' ORDER BY start) AS token, max(tag) AS tag,
    bool_and(unknown_han) AS unknown_han
FROM numbered JOIN texts USING (id)
GROUP BY 1, 2
