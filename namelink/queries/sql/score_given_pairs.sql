WITH cosines AS (
    SELECT review_id, coalesce(sum(a.weight * b.weight), 0) AS cosine
    FROM reviewed_pairs
    LEFT JOIN name_weights a ON a.name = patent_company
    LEFT JOIN name_weights b ON b.name = industry_company AND b.term = a.term
    GROUP BY 1
)
SELECT review_id, cosine,
    a.name IS NOT NULL AND b.name IS NOT NULL
        AND (a.province IN ('', b.province) OR b.province = '') AND (a.city IN ('', b.city) OR b.city = '')
        AND (a.district IN ('', b.district) OR b.district = '')
        AND (a.core IN ('', b.core) OR b.core = '') AS compatible,
    compatible AND round(cosine, 9) > 0.3 AS linked
FROM reviewed_pairs JOIN cosines USING (review_id)
LEFT JOIN name_fields a ON a.name = patent_company
LEFT JOIN name_fields b ON b.name = industry_company
