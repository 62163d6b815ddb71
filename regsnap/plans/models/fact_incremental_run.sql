WITH first_run AS (FROM valid_rows WHERE loaded_at < TIMESTAMP '2026-04-01'),
stored AS (
    SELECT *, 1 AS run_no FROM first_run
    UNION ALL
    SELECT *, 2 FROM valid_rows
    WHERE partition_annee_mois > (SELECT coalesce(max(partition_annee_mois), '') FROM first_run)
)
SELECT etablissement_sk, partition_annee_mois, siret, siren, nic,
       etat_admin_etab AS etat_etablissement, etat_admin_etab = 'Actif' AS est_actif, run_no
FROM stored
