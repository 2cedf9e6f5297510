SELECT dataset, study, count(*) AS rows,
       count(DISTINCT (improve_sample_id, improve_drug_id, time)) AS keys,
       count(DISTINCT improve_sample_id) AS samples, count(DISTINCT improve_drug_id) AS drugs,
       min(assay_date) AS first_assay_date, max(assay_date) AS last_assay_date
FROM experiments GROUP BY dataset, study
