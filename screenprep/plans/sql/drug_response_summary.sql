SELECT improve_drug_id AS improve_chem_id, count(*) AS response_rows,
       count(DISTINCT improve_sample_id) AS samples, count(DISTINCT dataset) AS datasets,
       avg(auc) AS mean_auc, avg(fit_auc) AS mean_fit_auc, avg(fit_ic50) AS mean_fit_ic50
FROM {{_wide}} GROUP BY improve_drug_id
