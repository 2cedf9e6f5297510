SELECT 'transcriptomics' AS kind, dataset, improve_sample_id, entrez_id,
       CASE WHEN isnan(transcriptomics) THEN NULL ELSE transcriptomics END AS value, source, study
FROM transcriptomics
UNION ALL
SELECT 'copy_number', dataset, improve_sample_id, entrez_id,
       CASE WHEN isnan(copy_number) THEN NULL ELSE copy_number END, source, study
FROM copy_number
