WITH k AS (SELECT DISTINCT e.improve_sample_id, e.improve_drug_id, e.time, e.study, e.dataset, r.rk
           FROM experiments e JOIN {{_dataset_rank}} r USING (dataset))
SELECT improve_sample_id, improve_drug_id, time, study, count(*) AS dataset_count,
       list(dataset ORDER BY rk) AS datasets
FROM k GROUP BY improve_sample_id, improve_drug_id, time, study HAVING count(*) >= 2
