SELECT annee, mois, count(*) AS raw_rows,
       count(*) FILTER (stage = 1) AS dropped_invalid,
       count(*) FILTER (stage = 2) AS dropped_not_active,
       count(*) FILTER (stage = 3) AS dropped_not_public,
       count(*) FILTER (stage = 4) AS dropped_no_commune,
       count(*) FILTER (stage = 5) AS counted_in_mart
FROM (
    SELECT annee, mois,
           CASE WHEN NOT is_valid THEN 1
                WHEN etat_admin_etab IS DISTINCT FROM 'Actif' THEN 2
                WHEN clean.diffusion IS DISTINCT FROM 'O' THEN 3
                WHEN clean.commune IS NULL THEN 4
                ELSE 5 END AS stage
    FROM raw_rows
)
GROUP BY annee, mois
