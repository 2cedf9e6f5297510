SELECT dataset, improve_sample_id, improve_drug_id, time, study, dose_response_metric, dose_response_value, assay_date, loaded_at
FROM {{_quarantine_tagged}} WHERE reason IS NULL
