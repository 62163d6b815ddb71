SELECT siren,
       max(partition_annee_mois) FILTER (dated AND clean.diffusion = 'O') AS last_public_month,
       max(partition_annee_mois) FILTER (dated AND clean.diffusion = 'P') AS last_restricted_month,
       count(clean.commune) FILTER (clean.diffusion = 'O' AND etat_admin_etab = 'Actif')
           AS mart_rows
FROM (SELECT *, annee BETWEEN 1901 AND 2100 AS dated FROM valid_rows)
WHERE siren IS NOT NULL
GROUP BY siren
HAVING last_restricted_month >= last_public_month AND mart_rows > 0
