SELECT column_name, kind, value AS bad_value,
       origin.siret, origin.annee, origin.mois, origin.file_id
FROM offending_cells
