WITH r AS {{response_table}},
e AS (SELECT DISTINCT 'SAMPLE_ID_' || CAST(improve_sample_id AS VARCHAR) AS s FROM transcriptomics WHERE dataset IN {{_eligible}}),
c AS (SELECT DISTINCT 'SAMPLE_ID_' || CAST(improve_sample_id AS VARCHAR) AS s FROM copy_number WHERE dataset IN {{_eligible}}),
m AS (SELECT DISTINCT 'SAMPLE_ID_' || CAST(improve_sample_id AS VARCHAR) AS s FROM mutations WHERE dataset IN {{_eligible}} AND entrez_id IS NOT NULL),
d AS (SELECT DISTINCT improve_chem_id FROM {{smiles_table}})
SELECT r.row_id, r.dataset, r.improve_sample_id, r.improve_chem_id, r.time, r.study,
       e.s IS NOT NULL AS has_expression, c.s IS NOT NULL AS has_copy_number,
       m.s IS NOT NULL AS has_mutations, d.improve_chem_id IS NOT NULL AS has_smiles,
       e.s IS NOT NULL AND c.s IS NOT NULL AND m.s IS NOT NULL AND d.improve_chem_id IS NOT NULL AS ready
FROM r LEFT JOIN e ON e.s = r.improve_sample_id LEFT JOIN c ON c.s = r.improve_sample_id
LEFT JOIN m ON m.s = r.improve_sample_id LEFT JOIN d ON d.improve_chem_id = r.improve_chem_id
