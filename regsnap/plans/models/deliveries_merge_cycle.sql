WITH delivered AS (
    SELECT printf('%d-%02d', annee, mois) AS partition_annee_mois,
           md5(coalesce(siren, '_dbt_utils_surrogate_key_null_') || '-'
               || coalesce(nic, '_dbt_utils_surrogate_key_null_') || '-'
               || partition_annee_mois) AS etablissement_sk,
           [siret, etat_admin_etab, activite_principale_etab,
            nullif(nullif(trim(tranche_effectif, ' '), ''), '[ND]')] AS arriving
    FROM appended_rows
    WHERE length(siret) = 14 AND annee <> 1900 AND mois BETWEEN 1 AND 12
    QUALIFY row_number() OVER (
        PARTITION BY etablissement_sk ORDER BY file_id DESC, row_no DESC, delivery DESC
    ) = 1
), stored AS (
    SELECT partition_annee_mois, etablissement_sk,
           [siret, etat_etablissement, code_naf_etab, tranche_effectif] AS held
    FROM fact
)
SELECT etablissement_sk, partition_annee_mois, merged[1] AS siret, merged[2] AS etat_etablissement,
       merged[3] AS code_naf_etab, merged[4] AS tranche_effectif,
       CASE WHEN arriving IS NULL THEN 'kept' WHEN held IS NULL THEN 'inserted' ELSE 'updated' END
           AS merge_action
FROM (SELECT *, coalesce(arriving, held) AS merged FROM stored NATURAL FULL JOIN delivered)
