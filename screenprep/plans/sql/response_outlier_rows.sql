WITH r AS {{response_table}},
ranges(metric, lowest, highest) AS (VALUES
  ('fit_auc', 0.0, 1.0), ('auc', 0.0, 1.0), ('aac', 0.0, 1.0), ('fit_einf', 0.0, NULL),
  ('fit_r2', NULL, 1.0), ('fit_ec50se', 0.0, NULL), ('dss', 0.0, NULL)),
long AS (
  SELECT row_id, dataset, improve_sample_id, improve_chem_id, time, study, metric, value
  FROM r UNPIVOT (value FOR metric IN (fit_auc, auc, aac, fit_einf, fit_r2, fit_ec50se, dss))
)
SELECT l.row_id, l.dataset, l.improve_sample_id, l.improve_chem_id, l.time, l.study, l.metric, l.value,
       CAST(g.lowest AS DOUBLE) AS lowest, CAST(g.highest AS DOUBLE) AS highest
FROM long l JOIN ranges g USING (metric)
WHERE l.value IS NOT NULL AND ((g.lowest IS NOT NULL AND l.value < g.lowest) OR (g.highest IS NOT NULL AND l.value > g.highest))
