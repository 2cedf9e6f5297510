SELECT gene_pos, entrez_id, count(*) AS samples,
       count(*) FILTER (WHERE copy_number_class = -2) AS loss_samples,
       count(*) FILTER (WHERE copy_number_class = 2) AS gain_samples,
       count(*) FILTER (WHERE copy_number_class = -2) / count(*) AS loss_fraction,
       count(*) FILTER (WHERE copy_number_class = 2) / count(*) AS gain_fraction
FROM {{_discretized_dense}} GROUP BY gene_pos, entrez_id
