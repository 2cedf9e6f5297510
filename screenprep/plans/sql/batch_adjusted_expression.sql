WITH cells AS (
  SELECT improve_sample_id, entrez_id, dataset, transcriptomics AS measured
  FROM {{merged_expression_cells}} WHERE isfinite(transcriptomics)
),
own AS (
  SELECT *, avg(measured) OVER d AS own, stddev_pop(measured) OVER d AS spread,
         min(measured) OVER d = max(measured) OVER d AS flat
  FROM cells WINDOW d AS (PARTITION BY entrez_id, dataset)
),
pooled AS (
  SELECT *, avg(measured) OVER g AS grand, sqrt(avg((measured - own) ^ 2) OVER g) AS pooled
  FROM own WINDOW g AS (PARTITION BY entrez_id)
)
SELECT improve_sample_id, entrez_id, dataset, measured,
       CASE WHEN flat THEN grand ELSE grand + (measured - own) * pooled / spread END AS adjusted
FROM pooled
