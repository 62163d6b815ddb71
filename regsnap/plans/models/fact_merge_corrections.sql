SELECT etablissement_sk, partition_annee_mois, siret, etat_admin_etab AS etat_etablissement,
       activite_principale_etab AS code_naf_etab, file_id,
       CASE WHEN loaded_at < TIMESTAMP '2026-04-01' THEN 'kept'
            WHEN min(loaded_at) OVER (PARTITION BY etablissement_sk) < TIMESTAMP '2026-04-01'
            THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM valid_rows
QUALIFY row_number() OVER (
    PARTITION BY etablissement_sk
    ORDER BY loaded_at DESC, file_id DESC, siret DESC,
             etat_admin_etab DESC NULLS LAST, activite_principale_etab DESC NULLS LAST
) = 1
