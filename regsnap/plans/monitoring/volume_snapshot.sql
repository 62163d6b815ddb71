SELECT DATE '2026-08-05' AS check_date, 'raw_etablissements' AS table_name, count(*) AS total_rows,
       count_if(etat_admin_etab IS NOT DISTINCT FROM 'Actif')::BIGINT AS rows_actifs,
       count_if(etat_admin_etab IS NOT DISTINCT FROM 'Fermé')::BIGINT AS rows_fermes,
       count_if(statut_diffusion IS NOT DISTINCT FROM 'P')::BIGINT AS rows_statut_p,
       floor(10000 * count_if(nullif(code_postal, '[ND]') IS NULL) / count(*) + 0.5) / 100
           AS pct_nd_code_postal
FROM raw_etablissements
