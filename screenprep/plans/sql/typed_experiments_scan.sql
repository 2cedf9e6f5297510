SELECT dataset, improve_sample_id, improve_drug_id, time, study, dose_response_metric,
       CASE WHEN isnan(dose_response_value) THEN NULL ELSE dose_response_value END AS dose_response_value,
       assay_date, loaded_at
FROM experiments
