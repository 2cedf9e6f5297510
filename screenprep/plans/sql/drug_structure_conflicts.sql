SELECT improve_drug_id, count(DISTINCT canSMILES) AS smiles_count, count(DISTINCT dataset) AS datasets,
       CAST(max(length(canSMILES)) AS INTEGER) AS max_smiles_length
FROM drugs GROUP BY improve_drug_id HAVING count(DISTINCT canSMILES) >= 2
