SELECT entrez_id, ensembl_gene_id, gene_symbol FROM {{_gene_reference_rows}}
