SELECT * EXCLUDE (etablissement_sk, partition_annee_mois, est_actif) FROM fact
