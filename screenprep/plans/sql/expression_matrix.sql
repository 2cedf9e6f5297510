SELECT improve_sample_id, gene_pos, entrez_id, ensembl_gene_id, gene_symbol, transcriptomics FROM {{_expression_dense}}
