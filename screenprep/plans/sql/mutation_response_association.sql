-- Every profiled sample is listed for every drug and gene, unlike in the job.
WITH counts AS MATERIALIZED (SELECT * FROM {{mutation_counts_long}}),
tested AS (
  SELECT r.improve_chem_id, g.entrez_id, r.response, coalesce(c.mutation_count, 0) > 0 AS mutated
  FROM {{_sample_responses}} r
  JOIN (SELECT DISTINCT improve_sample_id FROM counts) USING (improve_sample_id)
  CROSS JOIN (SELECT DISTINCT entrez_id FROM counts) g
  LEFT JOIN counts c ON c.improve_sample_id = r.improve_sample_id AND c.entrez_id = g.entrez_id
),
grouped AS (
  SELECT improve_chem_id, entrez_id,
         count(*) FILTER (WHERE mutated) AS mutated_samples, count(*) FILTER (WHERE NOT mutated) AS other_samples,
         avg(response) FILTER (WHERE mutated) AS mean_mutated, avg(response) FILTER (WHERE NOT mutated) AS mean_other,
         var_samp(response) FILTER (WHERE mutated) / count(*) FILTER (WHERE mutated)
           + var_samp(response) FILTER (WHERE NOT mutated) / count(*) FILTER (WHERE NOT mutated) AS error
  FROM tested GROUP BY ALL
  HAVING count(*) FILTER (WHERE mutated) >= 3 AND count(*) FILTER (WHERE NOT mutated) >= 3
)
SELECT improve_chem_id, entrez_id, mutated_samples, other_samples, mean_mutated, mean_other,
       CASE WHEN error > 0 THEN (mean_mutated - mean_other) / sqrt(error) END AS welch_t
FROM grouped
