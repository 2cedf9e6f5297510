-- Cells of each sample's winning dataset, NULL-valued cells kept.
WITH rows AS (
  SELECT t.improve_sample_id, t.entrez_id, t.dataset, r.rk,
         CASE WHEN isnan(t.copy_number) THEN NULL ELSE t.copy_number END AS v
  FROM copy_number t JOIN {{_dataset_rank}} r USING (dataset)
  WHERE t.dataset IN {{_eligible}}
),
cells AS (SELECT improve_sample_id, entrez_id, dataset, rk, avg(v) AS v FROM rows GROUP BY ALL)
SELECT * FROM cells QUALIFY rk = min(rk) OVER (PARTITION BY improve_sample_id)
