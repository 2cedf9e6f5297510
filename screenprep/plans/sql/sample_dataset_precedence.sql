WITH rows AS (
  SELECT 'transcriptomics' AS kind, dataset, improve_sample_id FROM transcriptomics WHERE dataset IN {{_eligible}}
  UNION ALL
  SELECT 'copy_number', dataset, improve_sample_id FROM copy_number WHERE dataset IN {{_eligible}}
),
per AS (SELECT kind, improve_sample_id, dataset, rk, count(*) AS n FROM rows JOIN {{_dataset_rank}} USING (dataset) GROUP BY ALL)
SELECT kind, improve_sample_id, arg_min(dataset, rk) AS winner, count(*) AS dataset_count,
       arg_min(n, rk) AS winner_rows, sum(n) - arg_min(n, rk) AS dropped_rows
FROM per GROUP BY kind, improve_sample_id
