SELECT improve_sample_id, gene_pos, entrez_id, ensembl_gene_id, gene_symbol, copy_number FROM {{_copy_number_dense}}
