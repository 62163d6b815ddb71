-- The row sets on which the SQL definitions of the jobs build.
WITH raw_rows AS NOT MATERIALIZED (
    SELECT *,
        coalesce(length(siret) = 14 AND annee <> 1900 AND mois BETWEEN 1 AND 12, false) AS is_valid,
        coalesce(etat_admin_etab, commune, code_postal, etablissement_siege, statut_diffusion)
            IS NULL AS is_hollow,
        printf('%d-%02d', annee, mois) AS partition_annee_mois,
        md5(coalesce(siren, '_dbt_utils_surrogate_key_null_') || '-'
            || coalesce(nic, '_dbt_utils_surrogate_key_null_') || '-'
            || partition_annee_mois) AS etablissement_sk,
        annee::BIGINT * 12 + mois AS month_no,
        {
            diffusion: nullif(nullif(trim(statut_diffusion, ' '), ''), '[ND]'),
            headcount: nullif(nullif(trim(tranche_effectif, ' '), ''), '[ND]'),
            category: nullif(nullif(trim(categorie_entreprise, ' '), ''), '[ND]'),
            postcode: nullif(nullif(trim(code_postal, ' '), ''), '[ND]'),
            commune: nullif(nullif(trim(commune, ' '), ''), '[ND]'),
            name: nullif(nullif(trim(denomination_unite_legale, ' '), ''), '[ND]')
        } AS clean,
        -- A text is a strict date if formatting the date it casts to gives the text back.
        [
            CASE WHEN length(d) = 10 AND try_cast(d AS DATE)::VARCHAR = d
                 THEN try_cast(d AS DATE) END
            FOR d IN [date_creation_etab_parsed, date_fermeture_etab, date_creation_ul]
        ] AS dates,
        dates[1] AS created_on,
        dates[2] AS closed_on,
        dates[3] AS unit_created_on,
        CASE WHEN date_creation_etab >= epoch_us(TIMESTAMP '1900-01-01')
              AND date_creation_etab < epoch_us(TIMESTAMP '2101-01-01')
             THEN make_timestamp(date_creation_etab)::DATE END AS epoch_day
    FROM raw_etablissements
),
valid_rows AS NOT MATERIALIZED (FROM raw_rows WHERE is_valid),
active_rows AS NOT MATERIALIZED (
    FROM valid_rows WHERE etat_admin_etab = 'Actif' AND clean.diffusion = 'O'
),
usable_rows AS NOT MATERIALIZED (
    FROM valid_rows WHERE annee BETWEEN 1901 AND 2100 AND etat_admin_etab IN ('Actif', 'Fermé')
),
winning_rows AS (
    FROM usable_rows
    QUALIFY row_number() OVER (
        PARTITION BY siret, annee, mois
        ORDER BY loaded_at DESC, etat_admin_etab DESC,
                 activite_principale_etab DESC NULLS LAST, code_commune DESC NULLS LAST
    ) = 1
),
fact AS (
    SELECT etablissement_sk, partition_annee_mois, etat_admin_etab = 'Actif' AS est_actif,
           siren, nic, siret,
           created_on AS date_creation_etab, closed_on AS date_fermeture_etab,
           unit_created_on AS date_creation_ul,
           etat_admin_etab AS etat_etablissement, etablissement_siege = 'oui' AS est_siege,
           clean.diffusion AS statut_diffusion,
           activite_principale_etab AS code_naf_etab, activite_principale_ul AS code_naf_ul,
           clean.headcount AS tranche_effectif, clean.category AS categorie_entreprise,
           categorie_juridique, caractere_employeur AS est_employeur,
           clean.postcode AS code_postal, clean.commune AS commune,
           code_commune, code_departement, departement, code_region, region,
           clean.name AS denomination, etat_admin_ul AS etat_unite_legale,
           annee AS annee_snapshot, mois AS mois_snapshot
    FROM valid_rows
),
mart AS (
    SELECT clean.commune AS commune, clean.postcode AS code_postal, code_commune, code_departement,
           coalesce(clean.category, 'Non renseignée') AS categorie_entreprise,
           count(*) AS nb_etablissements,
           count(*) FILTER (etablissement_siege = 'oui') AS nb_sieges,
           count(*) FILTER (caractere_employeur = 'Oui') AS nb_employeurs,
           avg(2026 - year(created_on)) AS anciennete_moy_annees,
           min(activite_principale_etab) AS naf_dominant,
           annee AS annee_snapshot, mois AS mois_snapshot
    FROM active_rows
    WHERE clean.commune IS NOT NULL
    GROUP BY clean.commune, clean.postcode, code_commune, code_departement, clean.category,
             annee, mois
),
-- One row per raw row and source column.
cells AS (
    FROM (
        SELECT coalesce(length(siret) = 14 AND annee <> 1900 AND mois BETWEEN 1 AND 12, false)
                   AS is_valid,
               {siren: siren, siret: siret, annee: annee, mois: mois,
                file_id: file_id, loaded_at: loaded_at} AS origin,
               row_number() OVER () AS row_id,
               COLUMNS(* EXCLUDE (file_id, loaded_at))::VARCHAR
        FROM raw_etablissements
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_valid, origin, row_id)))
),
source_tests (column_name, kind, accepted) AS (
    VALUES ('siret', 'not_null', NULL),
           ('siren', 'not_null', NULL),
           ('statut_diffusion', 'accepted_values', ['O', 'P']),
           ('etat_admin_etab', 'accepted_values', ['Actif', 'Fermé']),
           ('etat_admin_ul', 'accepted_values', ['Active', 'Cessée']),
           ('etablissement_siege', 'accepted_values', ['oui', 'non']),
           ('code_departement', 'accepted_values', ['44'])
),
offending_cells AS (
    FROM cells JOIN source_tests USING (column_name)
    WHERE if(kind = 'not_null', value IS NULL, NOT list_contains(accepted, value))
),
delivered_text AS (
    SELECT 'typed' AS delivery, COLUMNS(*)::VARCHAR FROM delivery_typed
    UNION ALL BY NAME SELECT 'text' AS delivery, COLUMNS(*)::VARCHAR FROM delivery_text
    UNION ALL BY NAME SELECT 'renamed' AS delivery, COLUMNS(*)::VARCHAR FROM delivery_renamed
),
delivered_rows AS (
    SELECT * REPLACE (file_id::BIGINT AS file_id, row_no::BIGINT AS row_no),
        [
            n FOR n IN [
                {name: 'date_creation_etab', text: date_creation_etab,
                 fits: try_cast(date_creation_etab AS BIGINT) IS NOT NULL},
                {name: 'annee', text: annee, fits: try_cast(annee AS INT) IS NOT NULL},
                {name: 'mois', text: mois, fits: try_cast(mois AS INT) IS NOT NULL}
            ]
            IF n.text IS NOT NULL AND NOT (n.fits AND regexp_full_match(n.text, ' *[+-]?[0-9]+ *'))
        ] AS faults
    FROM delivered_text
),
appended_rows AS (
    SELECT delivery, file_id, row_no, siren, nic, siret, statut_diffusion,
           try_cast(date_creation_etab AS BIGINT) AS date_creation_etab,
           tranche_effectif, activite_principale_etab, etablissement_siege, code_postal, commune,
           code_commune, departement, code_departement, region, code_region, etat_admin_etab,
           date_fermeture_etab, denomination_unite_legale, categorie_entreprise, etat_admin_ul,
           caractere_employeur, activite_principale_ul, categorie_juridique, date_creation_ul,
           try_cast(annee AS INT) AS annee, try_cast(mois AS INT) AS mois, date_creation_etab_parsed
    FROM delivered_rows
    WHERE len(faults) = 0 AND file_id NOT IN (SELECT file_id FROM raw_etablissements)
),
erasure_requests AS (FROM privacy_requests WHERE kind = 'EFFACEMENT'),
daily_totals AS (
    SELECT table_name, check_date, total_rows
    FROM monitoring_volume
    WHERE total_rows IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, check_date ORDER BY checked_at DESC NULLS LAST, total_rows DESC
    ) = 1
),
-- Each valid row with the greatest label of earlier days of loading.
judged_rows AS (
    SELECT *,
           (SELECT max(e.partition_annee_mois) FROM valid_rows e WHERE e.loaded_at < v.load_date)
               AS high_water
    FROM (SELECT *, loaded_at::DATE AS load_date FROM valid_rows) v
)
