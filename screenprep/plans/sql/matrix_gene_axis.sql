SELECT DISTINCT 'expression' AS matrix, gene_pos, entrez_id, ensembl_gene_id, gene_symbol FROM {{_expression_dense}}
UNION ALL SELECT DISTINCT 'copy_number', gene_pos, entrez_id, ensembl_gene_id, gene_symbol FROM {{_copy_number_dense}}
UNION ALL SELECT DISTINCT 'discretized_copy_number', gene_pos, entrez_id, ensembl_gene_id, gene_symbol FROM {{_copy_number_dense}}
UNION ALL SELECT DISTINCT 'mutation_count', gene_pos, entrez_id, ensembl_gene_id, gene_symbol FROM {{mutation_count_matrix}}
