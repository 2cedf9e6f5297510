SELECT improve_sample_id, entrez_id, dataset, v AS copy_number FROM {{_winning_copy_number}} WHERE v IS NOT NULL
