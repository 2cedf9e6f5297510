SELECT improve_sample_id, dataset, gene_pos, entrez_id, ensembl_gene_id, gene_symbol,
       CAST(CASE WHEN copy_number < 0 OR copy_number > 2 THEN NULL
                 WHEN copy_number <= 0.5210507 THEN -2
                 WHEN copy_number <= 0.7311832 THEN -1
                 WHEN copy_number <= 1.214125 THEN 0
                 WHEN copy_number <= 1.422233 THEN 1
                 ELSE 2 END AS INTEGER) AS copy_number_class
FROM {{_copy_number_dense}}
