WITH strangers AS (
    SELECT DISTINCT token
    FROM registry_names JOIN name_stems ON name = company_name JOIN text_tokens ON text = stem
    WHERE unknown_han
), endings AS (
    SELECT token[-size:] AS word, count(*) AS n_tokens
    FROM strangers JOIN range(2, 5) sizes(size) ON length(token) >= size + 2
    GROUP BY 1
)
SELECT * FROM endings e
WHERE n_tokens >= 3 AND n_tokens >= (SELECT count(*) FROM strangers) / 5000
    AND NOT EXISTS (
        SELECT 1 FROM endings o WHERE o.n_tokens = e.n_tokens AND o.word != e.word AND ends_with(o.word, e.word)
    )
