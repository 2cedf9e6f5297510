SELECT dataset, count(*) AS cells, count(*) FILTER (WHERE copy_number < 0) AS below_zero,
       count(*) FILTER (WHERE copy_number > 2) AS above_two,
       count(*) FILTER (WHERE copy_number IN (0, 0.5210507, 0.7311832, 1.214125, 1.422233, 2)) AS on_edge
FROM {{merged_copy_number_cells}} GROUP BY dataset
