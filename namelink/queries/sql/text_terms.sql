SELECT text, term, count(*)::INTEGER AS term_count
FROM (SELECT text, unnest(regexp_extract_all(lower(token), '[\pL\pN_]{2,}')) AS term FROM text_tokens)
GROUP BY 1, 2
