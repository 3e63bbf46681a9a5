-- Walk backwards from the companies that are not absorbed. Whatever is never reached leads into a cycle.
WITH RECURSIVE absorbed AS (SELECT company_id, successor_id FROM final_states WHERE successor_id IS NOT NULL),
reached AS (
    SELECT company_id, successor_id AS final_id, 1 AS n_steps
    FROM absorbed
    WHERE successor_id NOT IN (SELECT company_id FROM absorbed)
    UNION ALL
    SELECT a.company_id, final_id, n_steps + 1 FROM reached r JOIN absorbed a ON a.successor_id = r.company_id
)
SELECT company_id, final_id, n_steps, final_id IS NULL AS cyclic FROM absorbed LEFT JOIN reached USING (company_id)
