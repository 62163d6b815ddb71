SELECT * EXCLUDE (
    etablissement_sk, partition_annee_mois, est_actif,
    statut_diffusion, departement, code_region, region
)
FROM fact
WHERE est_actif AND statut_diffusion = 'O'
