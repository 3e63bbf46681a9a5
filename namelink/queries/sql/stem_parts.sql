-- One pass over each stem's tokens that fills the place levels, shortens the working text and gives each token a role.
WITH RECURSIVE pass AS (
    SELECT DISTINCT stem, 0 AS token_no, '' AS token, '' AS role, stem AS working, []::VARCHAR[] AS filled
    FROM name_stems
    UNION ALL
    SELECT stem, token_no, token,
        coalesce(level, if(contains(tag, 'trade') AND contains(working, token), 'trade', 'brand')),
        if(level IS NULL, working, replace(working, token, '')),
        if(level IS NULL, filled, list_append(filled, level))
    FROM (
        SELECT stem, working, filled, t.token_no, t.token, t.tag,
            list_filter(
                ['province', 'city', 'district'],
                lambda place: contains(t.tag, place) AND NOT list_contains(filled, place)
            )[1] AS level
        FROM pass JOIN text_tokens t ON t.text = pass.stem AND t.token_no = pass.token_no + 1
    )
), runs AS (
    SELECT *, token_no - min(token_no) OVER same_role + 1 = row_number() OVER same_role AS in_first_run
    FROM pass
    WINDOW same_role AS (PARTITION BY stem, role ORDER BY token_no)
)
SELECT stem,
    coalesce(max(coalesce(map_value, token)) FILTER (role = 'province'), '') AS province,
    coalesce(max(coalesce(map_value, token)) FILTER (role = 'city'), '') AS city,
    coalesce(max(coalesce(map_value, token)) FILTER (role = 'district'), '') AS district,
    coalesce(string_agg(token, '' ORDER BY token_no) FILTER (role = 'brand' AND in_first_run), '') AS brand,
    coalesce(string_agg(token, '' ORDER BY token_no) FILTER (role = 'trade' AND in_first_run), '') AS trade,
    translate(arg_max(working, token_no), '()（）', '') AS core
FROM runs LEFT JOIN gazetteer ON map_name = role AND map_key = token AND map_value != ''
GROUP BY stem
