WITH exp AS (
  SELECT dataset, improve_sample_id, improve_drug_id, time, study, dose_response_metric AS metric,
         CASE WHEN isnan(dose_response_value) THEN NULL ELSE dose_response_value END AS value
  FROM experiments
),
wide AS (
  SELECT dataset, improve_sample_id, improve_drug_id, time, study,
         avg(value) FILTER (WHERE metric = 'fit_auc') AS fit_auc,
         avg(value) FILTER (WHERE metric = 'fit_ic50') AS fit_ic50,
         avg(value) FILTER (WHERE metric = 'fit_r2') AS fit_r2,
         avg(value) FILTER (WHERE metric = 'fit_ec50se') AS fit_ec50se,
         avg(value) FILTER (WHERE metric = 'fit_einf') AS fit_einf,
         avg(value) FILTER (WHERE metric = 'fit_hs') AS fit_hs,
         avg(value) FILTER (WHERE metric = 'aac') AS aac,
         avg(value) FILTER (WHERE metric = 'auc') AS auc,
         avg(value) FILTER (WHERE metric = 'dss') AS dss
  FROM exp
  GROUP BY dataset, improve_sample_id, improve_drug_id, time, study
  HAVING count(*) FILTER (WHERE metric IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss')) > 0
)
SELECT CAST(row_number() OVER (ORDER BY r.rk, w.improve_sample_id, w.improve_drug_id, w.time NULLS FIRST, w.study NULLS FIRST) - 1 AS BIGINT) AS row_id,
       w.dataset,
       'SAMPLE_ID_' || CAST(w.improve_sample_id AS VARCHAR) AS improve_sample_id,
       w.improve_drug_id AS improve_chem_id,
       w.time, w.study,
       fit_auc, fit_ic50, fit_r2, fit_ec50se, fit_einf, fit_hs, aac, auc, dss
FROM wide w JOIN {{_dataset_rank}} r USING (dataset)
