SELECT improve_sample_id, entrez_id, dataset, v AS transcriptomics FROM {{_winning_transcriptomics}} WHERE v IS NOT NULL
