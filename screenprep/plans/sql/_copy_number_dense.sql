WITH win AS {{_winning_copy_number}},
ids AS (SELECT DISTINCT entrez_id FROM copy_number WHERE dataset IN {{_eligible}}),
axis AS (
  SELECT i.entrez_id, g.ensembl_gene_id, g.gene_symbol,
         CAST(row_number() OVER (ORDER BY i.entrez_id, g.source_row NULLS FIRST) - 1 AS INTEGER) AS gene_pos
  FROM ids i LEFT JOIN {{_gene_reference_rows}} g USING (entrez_id)
),
samples AS (SELECT DISTINCT improve_sample_id, dataset FROM win)
SELECT 'SAMPLE_ID_' || CAST(s.improve_sample_id AS VARCHAR) AS improve_sample_id, s.dataset,
       a.gene_pos, a.entrez_id, a.ensembl_gene_id, a.gene_symbol,
       coalesce(w.v, 1.0) AS copy_number, w.v IS NOT NULL AS measured
FROM samples s CROSS JOIN axis a
LEFT JOIN win w ON w.improve_sample_id = s.improve_sample_id AND w.entrez_id = a.entrez_id
