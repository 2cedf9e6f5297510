WITH names AS (
  SELECT dataset FROM dataset_catalog
  UNION SELECT dataset FROM experiments UNION SELECT dataset FROM drugs
  UNION SELECT dataset FROM transcriptomics UNION SELECT dataset FROM copy_number UNION SELECT dataset FROM mutations
),
c AS (
  SELECT n.dataset, k.dataset_ord,
    (SELECT count(*) FROM experiments x WHERE x.dataset = n.dataset) AS experiments_rows,
    (SELECT count(*) FROM drugs x WHERE x.dataset = n.dataset) AS drug_rows,
    (SELECT count(*) FROM transcriptomics x WHERE x.dataset = n.dataset) AS transcriptomics_rows,
    (SELECT count(*) FROM copy_number x WHERE x.dataset = n.dataset) AS copy_number_rows,
    (SELECT count(*) FROM mutations x WHERE x.dataset = n.dataset) AS mutation_rows
  FROM names n LEFT JOIN dataset_catalog k USING (dataset)
)
SELECT *, experiments_rows > 0 AS eligible FROM c
