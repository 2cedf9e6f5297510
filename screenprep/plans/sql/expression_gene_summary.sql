SELECT gene_pos, entrez_id, count(*) AS samples, count(*) FILTER (WHERE measured) AS measured,
       avg(transcriptomics) AS mean_value, stddev_samp(transcriptomics) AS stddev_value,
       min(transcriptomics) AS min_value, max(transcriptomics) AS max_value
FROM {{_expression_dense}} GROUP BY gene_pos, entrez_id
