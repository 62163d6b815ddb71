SELECT siret, min(partition_annee_mois) OVER life AS first_month,
       partition_annee_mois AS last_month,
       count(*) OVER life::INT AS months_seen,
       etat_admin_etab, activite_principale_etab, code_commune, loaded_at
FROM winning_rows
WINDOW life AS (PARTITION BY siret)
QUALIFY month_no = max(month_no) OVER life
