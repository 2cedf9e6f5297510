SELECT entrez_id, other_id AS ensembl_gene_id, gene_symbol, source_row
FROM genes
WHERE other_id_source = 'ensembl_gene'
QUALIFY row_number() OVER (PARTITION BY entrez_id, gene_symbol ORDER BY source_row) = 1
