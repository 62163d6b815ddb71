SELECT annee, mois, count(*) AS row_count, count(*) FILTER (is_hollow) AS hollow_rows,
       count(*) FILTER (
           NOT is_hollow
           AND etat_admin_etab || commune || code_postal || etablissement_siege || statut_diffusion
               IS NULL
       ) AS partly_null_rows,
       floor(10000 * hollow_rows / row_count + 0.5) / 100 AS hollow_pct
FROM valid_rows
GROUP BY annee, mois
