SELECT dataset, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, count(*) AS rows,
       count(*) FILTER (WHERE dose_response_metric IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss')) AS listed_metric_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(assay_date) > 30 * 86400 * 1000000::BIGINT) AS late_rows
FROM experiments GROUP BY 1, 2
