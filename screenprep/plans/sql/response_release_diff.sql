WITH rows AS (
  SELECT dataset, improve_sample_id, improve_drug_id, time, study, dose_response_metric AS metric,
         CASE WHEN isnan(dose_response_value) THEN NULL ELSE dose_response_value END AS v, loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS was_there
  FROM experiments
  WHERE dose_response_metric IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss')
),
found AS (
  SELECT dataset, improve_sample_id, improve_drug_id, time, study, metric,
         avg(v) FILTER (WHERE was_there) AS old_value, avg(v) AS new_value
  FROM rows GROUP BY ALL
),
old_keys AS (SELECT DISTINCT dataset, improve_sample_id, improve_drug_id, time, study FROM rows WHERE was_there)
SELECT f.dataset, 'SAMPLE_ID_' || CAST(f.improve_sample_id AS VARCHAR) AS improve_sample_id, f.improve_drug_id AS improve_chem_id, f.time, f.study,
       f.metric, old_value, new_value, k.dataset IS NULL AS new_key
FROM found f LEFT JOIN old_keys k
  ON f.dataset = k.dataset AND f.improve_sample_id = k.improve_sample_id AND f.improve_drug_id = k.improve_drug_id
 AND f.time IS NOT DISTINCT FROM k.time AND f.study IS NOT DISTINCT FROM k.study
WHERE (old_value IS NULL) <> (new_value IS NULL) OR abs(old_value - new_value) > 1e-9 * greatest(abs(old_value), abs(new_value))
