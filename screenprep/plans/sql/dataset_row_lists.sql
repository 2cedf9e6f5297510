WITH resp AS {{response_table}},
keys AS (SELECT DISTINCT dataset, improve_sample_id, improve_drug_id, time, study FROM experiments)
SELECT k.dataset, r.dataset AS source_dataset, r.row_id, r.improve_sample_id, r.improve_chem_id, r.time, r.study
FROM keys k JOIN resp r
  ON 'SAMPLE_ID_' || CAST(k.improve_sample_id AS VARCHAR) = r.improve_sample_id
 AND k.improve_drug_id = r.improve_chem_id
 AND k.time IS NOT DISTINCT FROM r.time
 AND k.study IS NOT DISTINCT FROM r.study
