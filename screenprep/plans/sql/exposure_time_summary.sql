SELECT dataset, time, count(*) AS response_rows, count(DISTINCT improve_sample_id) AS samples,
       count(DISTINCT improve_drug_id) AS drugs, avg(auc) AS mean_auc
FROM {{_wide}} GROUP BY dataset, time
