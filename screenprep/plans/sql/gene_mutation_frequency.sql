WITH g AS (SELECT entrez_id, arg_min(gene_symbol, source_row) AS gene_symbol
           FROM {{_gene_reference_rows}} WHERE gene_symbol IS NOT NULL GROUP BY entrez_id),
m AS (SELECT entrez_id, count(DISTINCT improve_sample_id) AS mutated_samples, count(DISTINCT mutation) AS distinct_calls
      FROM mutations WHERE dataset IN {{_eligible}} AND entrez_id IS NOT NULL AND mutation IS NOT NULL GROUP BY entrez_id)
SELECT m.entrez_id, g.gene_symbol, m.mutated_samples, m.distinct_calls FROM m LEFT JOIN g USING (entrez_id)
