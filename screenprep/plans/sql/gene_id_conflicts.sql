SELECT entrez_id, count(DISTINCT gene_symbol) AS symbols, count(DISTINCT other_id) AS ensembl_ids, count(*) AS rows
FROM genes WHERE other_id_source = 'ensembl_gene' GROUP BY entrez_id
HAVING count(DISTINCT gene_symbol) >= 2 OR count(DISTINCT other_id) >= 2
