SELECT improve_sample_id, dataset, count(*) FILTER (WHERE measured) AS measured,
       count(*) FILTER (WHERE NOT measured) AS filled,
       avg(transcriptomics) FILTER (WHERE measured) AS mean_value
FROM {{_expression_dense}} GROUP BY improve_sample_id, dataset
