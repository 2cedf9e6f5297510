SELECT improve_sample_id,
       list_sort(list(DISTINCT nullif(lower(trim(cancer_type)), '')) FILTER (WHERE nullif(lower(trim(cancer_type)), '') IS NOT NULL)) AS cancer_types,
       count(DISTINCT dataset) AS datasets
FROM samples GROUP BY improve_sample_id
HAVING count(DISTINCT nullif(lower(trim(cancer_type)), '')) >= 2
