WITH masked AS (
    SELECT row_id, column_name,
           CASE WHEN column_name NOT IN (
                    SELECT lower(column_name) FROM model_columns
                    WHERE model_name = 'raw_etablissements' AND pii
                ) THEN value
                WHEN column_name NOT IN ('date_creation_etab', 'annee', 'mois') THEN sha256(value)
           END AS value
    FROM cells
)
SELECT * EXCLUDE (row_id) REPLACE (
    date_creation_etab::BIGINT AS date_creation_etab, annee::INT AS annee, mois::INT AS mois
)
FROM masked PIVOT (
    any_value(value) FOR column_name IN (
        siren, nic, siret, statut_diffusion, date_creation_etab, tranche_effectif,
        activite_principale_etab, etablissement_siege, code_postal, commune, code_commune,
        departement, code_departement, region, code_region, etat_admin_etab, date_fermeture_etab,
        denomination_unite_legale, categorie_entreprise, etat_admin_ul, caractere_employeur,
        activite_principale_ul, categorie_juridique, date_creation_ul, annee, mois,
        date_creation_etab_parsed
    )
)
