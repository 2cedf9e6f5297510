WITH rows AS (
  SELECT 'transcriptomics' AS kind, entrez_id, improve_sample_id FROM transcriptomics WHERE dataset IN {{_eligible}}
  UNION ALL SELECT 'copy_number', entrez_id, improve_sample_id FROM copy_number WHERE dataset IN {{_eligible}}
  UNION ALL SELECT 'mutations', entrez_id, improve_sample_id FROM mutations WHERE dataset IN {{_eligible}}
)
SELECT kind, entrez_id, count(*) AS rows, count(DISTINCT improve_sample_id) AS samples
FROM rows
WHERE entrez_id IS NOT NULL AND entrez_id NOT IN (SELECT entrez_id FROM {{_gene_reference_rows}})
GROUP BY kind, entrez_id
