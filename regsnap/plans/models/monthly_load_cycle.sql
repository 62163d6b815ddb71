WITH loaded AS (
    SELECT *, printf('%d-%02d', annee, mois) AS partition_annee_mois,
           etat_admin_etab = 'Actif' AND trim(statut_diffusion, ' ') = 'O'
               AND trim(commune, ' ') NOT IN ('', '[ND]') AS counted,
           [
               nullif(nullif(trim(v, ' '), ''), '[ND]')
               FOR v IN [commune, code_postal, categorie_entreprise]
           ] || [code_commune, code_departement] AS mart_group
    FROM (FROM raw_etablissements UNION ALL BY NAME FROM appended_rows)
    WHERE length(siret) = 14 AND annee <> 1900 AND mois BETWEEN 1 AND 12
)
SELECT partition_annee_mois,
       count(delivery) AS rows_delivered,
       count(*) - count(delivery) AS fact_rows_before,
       if(partition_annee_mois > (SELECT coalesce(max(partition_annee_mois), '') FROM valid_rows),
          count(*), fact_rows_before) AS fact_rows_after,
       count(DISTINCT mart_group) FILTER (counted) AS mart_rows,
       count(*) FILTER (counted) AS mart_establishments
FROM loaded
GROUP BY partition_annee_mois
