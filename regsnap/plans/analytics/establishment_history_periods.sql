WITH grouped AS (
    SELECT *,
           row_number() OVER (PARTITION BY siret ORDER BY month_no) - row_number() OVER (
               PARTITION BY siret, etat_admin_etab, activite_principale_etab, code_commune
               ORDER BY month_no
           ) AS stretch
    FROM winning_rows
)
SELECT siret, min(partition_annee_mois) AS valid_from,
       lead(valid_from) OVER (PARTITION BY siret ORDER BY valid_from) AS valid_until,
       count(*)::INT AS months_seen, etat_admin_etab, activite_principale_etab, code_commune
FROM grouped
GROUP BY siret, etat_admin_etab, activite_principale_etab, code_commune, stretch
