WITH cut AS (
    SELECT name, list(token ORDER BY token_no) AS tokens FROM normal_forms JOIN text_tokens ON text = form GROUP BY 1
), differences AS (
    SELECT verdict, list_filter(list_zip(a.tokens, b.tokens), lambda pair: pair[1] != pair[2]) AS swaps
    FROM judged_pairs JOIN cut a ON a.name = patent_company JOIN cut b ON b.name = industry_company
    WHERE len(a.tokens) = len(b.tokens)
), trades AS (SELECT word FROM load_lexicon WHERE contains(tag, 'trade'))
SELECT least(swaps[1][1], swaps[1][2]) AS word_a, greatest(swaps[1][1], swaps[1][2]) AS word_b,
    count(*) FILTER (verdict) AS n_same, count(*) FILTER (NOT verdict) AS n_different, n_same / count(*) AS same_rate
FROM differences
WHERE len(swaps) = 1 AND swaps[1][1] IN (SELECT word FROM trades) AND swaps[1][2] IN (SELECT word FROM trades)
GROUP BY 1, 2
HAVING n_same > 0
