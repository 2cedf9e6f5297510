WITH types AS (
  SELECT DISTINCT dataset, improve_sample_id, nullif(lower(trim(cancer_type)), '') AS cancer_type FROM samples
)
SELECT t.cancer_type, w.improve_drug_id AS improve_chem_id, count(*) AS response_rows,
       count(DISTINCT w.improve_sample_id) AS samples, avg(w.auc) AS mean_auc
FROM {{_wide}} w LEFT JOIN types t ON t.dataset = w.dataset AND t.improve_sample_id = w.improve_sample_id
GROUP BY t.cancer_type, w.improve_drug_id
