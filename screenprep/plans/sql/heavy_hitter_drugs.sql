WITH c AS (SELECT dataset, improve_drug_id, count(*) AS est_rows FROM experiments GROUP BY ALL)
SELECT dataset, improve_drug_id, est_rows FROM c
QUALIFY est_rows >= 0.01 * sum(est_rows) OVER (PARTITION BY dataset)
