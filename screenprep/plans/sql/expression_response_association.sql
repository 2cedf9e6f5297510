SELECT r.improve_chem_id, e.entrez_id, count(*) AS samples,
       CASE WHEN min(response) < max(response) AND min(transcriptomics) < max(transcriptomics) THEN corr(response, transcriptomics) END AS pearson
FROM {{_sample_responses}} r JOIN {{merged_expression_cells}} e USING (improve_sample_id)
WHERE e.entrez_id <> 0
GROUP BY ALL HAVING count(*) >= 5
