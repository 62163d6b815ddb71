SELECT etablissement_sk, partition_annee_mois, siret, etat_admin_etab AS etat_etablissement,
       activite_principale_etab AS code_naf_etab, file_id, loaded_at
FROM valid_rows
QUALIFY row_number() OVER (
    PARTITION BY etablissement_sk
    ORDER BY loaded_at DESC, file_id DESC, siret DESC,
             etat_admin_etab DESC NULLS LAST, activite_principale_etab DESC NULLS LAST
) = 1
