SELECT entrez_id, improve_sample_id, count(DISTINCT mutation) AS mutation_count
FROM mutations
WHERE dataset IN {{_eligible}} AND entrez_id IS NOT NULL
GROUP BY entrez_id, improve_sample_id
