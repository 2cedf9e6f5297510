WITH r AS MATERIALIZED (SELECT * FROM {{_sample_responses}})
SELECT a.improve_chem_id AS drug_a, b.improve_chem_id AS drug_b, count(*) AS samples,
       CASE WHEN min(a.response) < max(a.response) AND min(b.response) < max(b.response) THEN corr(a.response, b.response) END AS pearson
FROM r a JOIN r b ON a.improve_sample_id = b.improve_sample_id AND a.improve_chem_id < b.improve_chem_id
GROUP BY ALL HAVING count(*) >= 5
