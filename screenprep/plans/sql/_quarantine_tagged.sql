SELECT dataset, improve_sample_id, improve_drug_id, time, study, dose_response_metric,
       CASE WHEN isnan(dose_response_value) THEN NULL ELSE dose_response_value END AS dose_response_value,
       assay_date, loaded_at,
       CASE WHEN improve_sample_id IS NULL THEN 'null_sample'
            WHEN improve_drug_id IS NULL THEN 'null_drug'
            WHEN dose_response_metric IS NULL OR dose_response_metric NOT IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss') THEN 'unlisted_metric'
            WHEN dose_response_value IS NULL OR isnan(dose_response_value) THEN 'null_value' END AS reason
FROM experiments
