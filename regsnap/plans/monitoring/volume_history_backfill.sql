WITH days AS (
    SELECT unnest(generate_series(min(loaded_at)::DATE, DATE '2026-08-05', INTERVAL 1 DAY))::DATE
               AS check_date
    FROM raw_etablissements
),
-- Summer time runs from the last Sunday of March to the last Sunday of October.
checks AS (
    SELECT check_date,
           make_date(year(check_date), 3, 31) AS march,
           make_date(year(check_date), 10, 31) AS october,
           check_date >= march - dayofweek(march)::INT
               AND check_date < october - dayofweek(october)::INT AS summer,
           check_date + if(summer, INTERVAL 3 HOUR, INTERVAL 4 HOUR) AS checked_at
    FROM days
)
SELECT check_date, count(file_id) AS total_rows,
       if(total_rows > 0, count(*) FILTER (etat_admin_etab = 'Actif'), NULL) AS rows_actifs,
       if(total_rows > 0, count(*) FILTER (etat_admin_etab = 'Fermé'), NULL) AS rows_fermes,
       if(total_rows > 0, count(*) FILTER (statut_diffusion = 'P'), NULL) AS rows_statut_p,
       floor(
           10000 * (total_rows - count(nullif(code_postal, '[ND]'))) / nullif(total_rows, 0) + 0.5
       ) / 100 AS pct_nd_code_postal
FROM checks LEFT JOIN raw_etablissements ON loaded_at <= checked_at
GROUP BY check_date
