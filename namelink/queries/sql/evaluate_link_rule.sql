WITH settings AS (SELECT range::INTEGER AS threshold_pct, unnest([false, true]) AS verified FROM range(30, 91, 10)),
predictions AS (
    SELECT threshold_pct, verified, verdict,
        round(cosine, 9) > threshold_pct / 100 AND (compatible OR NOT verified) AS same
    FROM settings LEFT JOIN (SELECT * FROM judged_pairs JOIN score_given_pairs USING (review_id)) ON true
)
SELECT threshold_pct, verified,
    count(*) FILTER (same AND verdict) AS true_pos, count(*) FILTER (same AND NOT verdict) AS false_pos,
    count(*) FILTER (NOT same AND verdict) AS false_neg, count(*) FILTER (NOT same AND NOT verdict) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS link_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS link_recall
FROM predictions
GROUP BY 1, 2
