WITH p AS {{sample_dataset_precedence}},
r AS (SELECT p.kind, p.improve_sample_id, p.winner AS dataset,
             CAST(row_number() OVER (PARTITION BY p.kind ORDER BY d.rk, p.improve_sample_id) - 1 AS INTEGER) AS sample_pos
      FROM p JOIN {{_dataset_rank}} d ON d.dataset = p.winner)
SELECT CASE kind WHEN 'transcriptomics' THEN 'expression' ELSE 'copy_number' END AS matrix,
       'SAMPLE_ID_' || CAST(improve_sample_id AS VARCHAR) AS improve_sample_id, dataset, sample_pos FROM r
UNION ALL
SELECT 'discretized_copy_number', 'SAMPLE_ID_' || CAST(improve_sample_id AS VARCHAR), dataset, sample_pos FROM r WHERE kind = 'copy_number'
UNION ALL
SELECT DISTINCT 'mutation_count', improve_sample_id, CAST(NULL AS VARCHAR), sample_pos FROM {{mutation_count_matrix}}
