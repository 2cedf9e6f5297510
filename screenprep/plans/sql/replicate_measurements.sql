WITH v AS (
  SELECT dataset, improve_sample_id, improve_drug_id, time, study, dose_response_metric AS metric,
         dose_response_value AS value
  FROM experiments
  WHERE dose_response_metric IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss')
    AND dose_response_value IS NOT NULL AND NOT isnan(dose_response_value)
)
SELECT dataset, improve_sample_id, improve_drug_id, time, study, metric, count(*) AS n_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM v GROUP BY ALL HAVING count(*) >= 2
