SELECT DISTINCT improve_drug_id AS improve_chem_id, canSMILES
FROM drugs
WHERE dataset IN {{_eligible}} AND improve_drug_id IS NOT NULL AND canSMILES IS NOT NULL
