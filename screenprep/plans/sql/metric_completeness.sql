WITH w AS {{_wide}}
SELECT dataset, metric, response_rows, filled_rows, filled_rows / response_rows AS filled_fraction
FROM (
  SELECT dataset, count(*) AS response_rows,
         count(fit_auc) AS fit_auc, count(fit_ic50) AS fit_ic50, count(fit_r2) AS fit_r2,
         count(fit_ec50se) AS fit_ec50se, count(fit_einf) AS fit_einf, count(fit_hs) AS fit_hs,
         count(aac) AS aac, count(auc) AS auc, count(dss) AS dss
  FROM w GROUP BY dataset
) UNPIVOT (filled_rows FOR metric IN (fit_auc, fit_ic50, fit_r2, fit_ec50se, fit_einf, fit_hs, aac, auc, dss))
