WITH w AS {{_wide}},
long AS (
  SELECT dataset, 'fit_auc' AS metric, auc, fit_auc AS v FROM w
  UNION ALL SELECT dataset, 'aac', auc, aac FROM w
  UNION ALL SELECT dataset, 'fit_ic50', auc, fit_ic50 FROM w
),
agg AS (
  SELECT dataset, metric,
         count(*) FILTER (WHERE auc IS NOT NULL AND v IS NOT NULL) AS n,
         corr(v, auc) FILTER (WHERE auc IS NOT NULL AND v IS NOT NULL) AS r,
         var_pop(auc) FILTER (WHERE auc IS NOT NULL AND v IS NOT NULL) AS va,
         var_pop(v) FILTER (WHERE auc IS NOT NULL AND v IS NOT NULL) AS vb
  FROM long GROUP BY dataset, metric
)
SELECT dataset, metric, n, CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN r END AS pearson FROM agg
