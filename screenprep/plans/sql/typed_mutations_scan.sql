SELECT dataset, improve_sample_id, entrez_id, mutation FROM mutations
