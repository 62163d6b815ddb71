WITH published AS (
    SELECT DISTINCT partition_annee_mois, etablissement_sk,
           code_departement, code_naf_etab, categorie_juridique, tranche_effectif
    FROM fact
    WHERE statut_diffusion = 'O'
),
sized AS (
    SELECT partition_annee_mois,
           count(*) OVER (
               PARTITION BY partition_annee_mois, code_departement, code_naf_etab,
                            categorie_juridique, tranche_effectif
           ) AS look_alikes
    FROM published
)
SELECT partition_annee_mois, count(*) AS establishments,
       count(*) FILTER (look_alikes = 1) AS singled_out,
       count(*) FILTER (look_alikes < 5) AS at_risk,
       (20000 * at_risk + establishments) // (2 * establishments) / 100 AS at_risk_pct
FROM sized
GROUP BY partition_annee_mois
