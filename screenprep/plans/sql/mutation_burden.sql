SELECT improve_sample_id, count(DISTINCT (entrez_id, mutation)) AS distinct_calls,
       count(DISTINCT entrez_id) AS mutated_genes, count(DISTINCT dataset) AS datasets
FROM mutations
WHERE dataset IN {{_eligible}} AND entrez_id IS NOT NULL AND mutation IS NOT NULL
GROUP BY improve_sample_id
