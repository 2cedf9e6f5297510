WITH w AS (SELECT x.*, r.rk FROM {{_wide}} x JOIN {{_dataset_rank}} r USING (dataset))
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, count(*) AS shared_keys,
       count(*) FILTER (WHERE a.auc IS NOT NULL AND b.auc IS NOT NULL) AS auc_pairs,
       avg(abs(a.auc - b.auc)) FILTER (WHERE a.auc IS NOT NULL AND b.auc IS NOT NULL) AS mean_abs_auc_diff
FROM w a JOIN w b
  ON a.improve_sample_id = b.improve_sample_id AND a.improve_drug_id = b.improve_drug_id
 AND a.time IS NOT DISTINCT FROM b.time AND a.study IS NOT DISTINCT FROM b.study AND a.rk < b.rk
GROUP BY a.dataset, b.dataset
