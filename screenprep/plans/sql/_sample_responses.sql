-- A sample's auc for a drug: the mean over its response rows.
SELECT CAST(substr(improve_sample_id, 11) AS BIGINT) AS improve_sample_id, improve_chem_id, avg(auc) AS response
FROM {{response_table}} WHERE isfinite(auc) GROUP BY ALL
