SELECT dataset, improve_sample_id, improve_drug_id, time, study, dose_response_metric, dose_response_value, loaded_at, reason
FROM {{_quarantine_tagged}} WHERE reason IS NOT NULL
