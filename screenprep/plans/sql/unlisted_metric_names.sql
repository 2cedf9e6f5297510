SELECT dataset, dose_response_metric, count(*) AS rows,
       CASE WHEN lower(trim(dose_response_metric)) IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss')
            THEN lower(trim(dose_response_metric)) END AS near_miss
FROM experiments
WHERE dose_response_metric NOT IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss')
GROUP BY dataset, dose_response_metric
