SELECT published_on, count(*) AS n_mentions, count(*) FILTER (n_links > 0) AS n_linked,
    n_linked / n_mentions AS match_rate
FROM (
    SELECT DISTINCT published_at::DATE AS published_on, patent_id, patent_company
    FROM mentions
    WHERE published_at IS NOT NULL
)
JOIN best_match USING (patent_company)
GROUP BY 1
