-- Every ordered pair of names with a cosine above 0.3, and the first field on which they conflict.
-- The products of a name with n terms can sum to 0.3 only if one of them exceeds 0.3 / n.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY name) AS n_terms FROM name_weights),
possible AS (
    SELECT DISTINCT a.name AS name_a, b.name AS name_b
    FROM sized a JOIN sized b USING (term)
    WHERE a.weight * b.weight * least(a.n_terms, b.n_terms) > 0.29
), scored AS (
    SELECT name_a, name_b, sum(a.weight * b.weight) AS cosine
    FROM possible JOIN name_weights a ON a.name = name_a LEFT JOIN name_weights b ON b.name = name_b AND b.term = a.term
    GROUP BY 1, 2
)
SELECT name_a, name_b, cosine, round(cosine, 6) AS sim,
    list_filter(
        [
            ['province', a.province, b.province], ['city', a.city, b.city], ['district', a.district, b.district],
            ['core', a.core, b.core]
        ],
        lambda field: field[2] != '' AND field[3] != '' AND field[2] != field[3]
    )[1] AS clash
FROM scored JOIN name_fields a ON a.name = name_a JOIN name_fields b ON b.name = name_b
WHERE round(cosine, 9) > 0.3
