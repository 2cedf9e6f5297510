SELECT dataset, improve_sample_id, improve_drug_id, min(loaded_at) AS first_loaded_at,
       min(assay_date) AS first_assay_date, count(*) AS rows
FROM experiments GROUP BY dataset, improve_sample_id, improve_drug_id
