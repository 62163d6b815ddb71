SELECT loaded_at::DATE AS load_date, count(*) AS total_rows,
       count(*) FILTER (etat_admin_etab = 'Actif') AS rows_actifs,
       count(*) FILTER (etat_admin_etab = 'Fermé') AS rows_fermes,
       count(*) FILTER (statut_diffusion = 'P') AS rows_statut_p,
       floor(10000 * (total_rows - count(nullif(code_postal, '[ND]'))) / total_rows + 0.5) / 100
           AS pct_nd_code_postal
FROM raw_etablissements
GROUP BY load_date
