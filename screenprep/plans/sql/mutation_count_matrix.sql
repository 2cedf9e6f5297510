WITH counts AS {{mutation_counts_long}},
axis AS (
  SELECT i.entrez_id, g.ensembl_gene_id, g.gene_symbol,
         CAST(row_number() OVER (ORDER BY i.entrez_id, g.source_row) - 1 AS INTEGER) AS gene_pos
  FROM (SELECT DISTINCT entrez_id FROM counts) i JOIN {{_gene_reference_rows}} g USING (entrez_id)
  WHERE g.gene_symbol IS NOT NULL
),
samples AS (
  SELECT improve_sample_id, label,
         CAST(row_number() OVER (ORDER BY label COLLATE "binary") - 1 AS INTEGER) AS sample_pos
  FROM (SELECT DISTINCT improve_sample_id, 'SAMPLE_ID_' || CAST(improve_sample_id AS VARCHAR) AS label FROM counts)
)
SELECT s.label AS improve_sample_id, s.sample_pos, a.gene_pos, a.entrez_id, a.ensembl_gene_id, a.gene_symbol,
       CAST(coalesce(c.mutation_count, 0) AS BIGINT) AS mutation_count
FROM samples s CROSS JOIN axis a
LEFT JOIN counts c ON c.improve_sample_id = s.improve_sample_id AND c.entrez_id = a.entrez_id
