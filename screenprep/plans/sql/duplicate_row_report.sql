SELECT 'experiments' AS "table", dataset, count(*) AS rows, count(DISTINCT e) AS distinct_rows, count(*) - count(DISTINCT e) AS repeated_rows FROM experiments e GROUP BY dataset
UNION ALL SELECT 'drugs', dataset, count(*), count(DISTINCT d), count(*) - count(DISTINCT d) FROM drugs d GROUP BY dataset
UNION ALL SELECT 'samples', dataset, count(*), count(DISTINCT s), count(*) - count(DISTINCT s) FROM samples s GROUP BY dataset
UNION ALL SELECT 'transcriptomics', dataset, count(*), count(DISTINCT t), count(*) - count(DISTINCT t) FROM transcriptomics t GROUP BY dataset
UNION ALL SELECT 'copy_number', dataset, count(*), count(DISTINCT c), count(*) - count(DISTINCT c) FROM copy_number c GROUP BY dataset
UNION ALL SELECT 'mutations', dataset, count(*), count(DISTINCT m), count(*) - count(DISTINCT m) FROM mutations m GROUP BY dataset
