WITH last AS (
  SELECT dataset, improve_sample_id, improve_drug_id, time, study, max(loaded_at) AS last_loaded_at
  FROM experiments
  WHERE dose_response_metric IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss')
  GROUP BY ALL
)
SELECT r.dataset, r.improve_sample_id, r.improve_chem_id, r.time, r.study,
       r.fit_auc, r.fit_ic50, r.fit_r2, r.fit_ec50se, r.fit_einf, r.fit_hs, r.aac, r.auc, r.dss, l.last_loaded_at
FROM {{response_table}} r JOIN last l
  ON r.dataset = l.dataset AND r.improve_sample_id = 'SAMPLE_ID_' || CAST(l.improve_sample_id AS VARCHAR)
 AND r.improve_chem_id = l.improve_drug_id AND r.time IS NOT DISTINCT FROM l.time AND r.study IS NOT DISTINCT FROM l.study
