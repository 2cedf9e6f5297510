WITH s AS (SELECT improve_chem_id, count(*) AS n FROM {{smiles_table}} GROUP BY improve_chem_id),
d AS (SELECT DISTINCT dataset, improve_drug_id FROM {{_wide}})
SELECT d.dataset, count(*) AS drugs, count(*) FILTER (WHERE s.n >= 1) AS with_smiles,
       count(*) FILTER (WHERE s.n IS NULL) AS without_smiles, count(*) FILTER (WHERE s.n >= 2) AS multi_smiles
FROM d LEFT JOIN s ON s.improve_chem_id = d.improve_drug_id
GROUP BY d.dataset
