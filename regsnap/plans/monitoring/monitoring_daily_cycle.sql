SELECT * EXCLUDE (checked_at) FROM monitoring_volume WHERE check_date >= DATE '2026-07-30'
UNION ALL
SELECT day, 'raw_etablissements', count(file_id) AS total,
       if(total > 0, count(*) FILTER (etat_admin_etab = 'Actif'), NULL),
       if(total > 0, count(*) FILTER (etat_admin_etab = 'Fermé'), NULL),
       if(total > 0, count(*) FILTER (statut_diffusion = 'P'), NULL),
       floor(10000 * count(*) FILTER (nullif(code_postal, '[ND]') IS NULL) / nullif(total, 0) + 0.5)
           / 100
FROM unnest([DATE '2026-08-05', DATE '2026-08-06']) AS days(day)
LEFT JOIN (
    SELECT *, DATE '2026-08-05' AS since FROM raw_etablissements
    UNION ALL BY NAME SELECT *, DATE '2026-08-06' AS since FROM appended_rows
) ON since <= day
GROUP BY day
