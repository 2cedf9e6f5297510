WITH s AS (SELECT DISTINCT improve_sample_id FROM samples),
d AS (SELECT DISTINCT improve_drug_id FROM drugs),
g AS (SELECT DISTINCT entrez_id FROM genes)
SELECT 'experiments' AS "table", dataset, count(*) AS rows,
       count(*) FILTER (WHERE improve_sample_id NOT IN (SELECT improve_sample_id FROM s)) AS unknown_sample_rows,
       count(*) FILTER (WHERE improve_drug_id NOT IN (SELECT improve_drug_id FROM d)) AS unknown_drug_rows,
       CAST(NULL AS BIGINT) AS unknown_gene_rows
FROM experiments GROUP BY dataset
UNION ALL
SELECT 'transcriptomics', dataset, count(*),
       count(*) FILTER (WHERE improve_sample_id NOT IN (SELECT improve_sample_id FROM s)), NULL,
       count(*) FILTER (WHERE entrez_id IS NOT NULL AND entrez_id NOT IN (SELECT entrez_id FROM g))
FROM transcriptomics GROUP BY dataset
UNION ALL
SELECT 'copy_number', dataset, count(*),
       count(*) FILTER (WHERE improve_sample_id NOT IN (SELECT improve_sample_id FROM s)), NULL,
       count(*) FILTER (WHERE entrez_id IS NOT NULL AND entrez_id NOT IN (SELECT entrez_id FROM g))
FROM copy_number GROUP BY dataset
UNION ALL
SELECT 'mutations', dataset, count(*),
       count(*) FILTER (WHERE improve_sample_id NOT IN (SELECT improve_sample_id FROM s)), NULL,
       count(*) FILTER (WHERE entrez_id IS NOT NULL AND entrez_id NOT IN (SELECT entrez_id FROM g))
FROM mutations GROUP BY dataset
