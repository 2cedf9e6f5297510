SELECT improve_sample_id, copy_number_class, count(*) AS cells FROM {{_discretized_dense}} GROUP BY ALL
