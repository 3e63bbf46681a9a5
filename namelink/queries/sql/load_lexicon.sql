WITH entries AS (
    SELECT line_no, regexp_extract(
        regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        '^(.*?)(?: ([0-9]+))?(?: ([a-z]+))?$',
        ['word', 'freq', 'tag']
    ) AS entry
    FROM lexicon_lines
)
SELECT entry.word AS word,
    arg_max(try_cast(entry.freq AS BIGINT), line_no) AS freq,
    arg_max(nullif(entry.tag, ''), line_no) AS tag
FROM entries
WHERE entry.word != ''
GROUP BY 1
