SELECT siret, partition_annee_mois, file_id, loaded_at, high_water,
       partition_annee_mois IN (
           SELECT partition_annee_mois FROM judged_rows
           WHERE high_water IS NULL OR partition_annee_mois > high_water
       ) AS month_in_fact
FROM judged_rows
WHERE partition_annee_mois <= high_water
