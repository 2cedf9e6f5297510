SELECT dataset, improve_sample_id, improve_drug_id, time, study,
       fit_auc, fit_ic50, fit_r2, fit_ec50se, fit_einf, fit_hs, aac, auc, dss
FROM (
  SELECT w.*, CAST(substr(w.improve_sample_id, 11) AS BIGINT) AS sid FROM {{response_table}} w
) t(row_id, dataset, label, improve_drug_id, time, study, fit_auc, fit_ic50, fit_r2, fit_ec50se, fit_einf, fit_hs, aac, auc, dss, improve_sample_id)
