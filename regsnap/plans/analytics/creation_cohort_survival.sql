SELECT creation_year, annee, mois, count(*) AS establishments,
       count(*) FILTER (etat_admin_etab = 'Actif') AS still_active,
       still_active / establishments AS active_share
FROM winning_rows
JOIN (SELECT siret, min(year(created_on))::INT AS creation_year FROM usable_rows GROUP BY siret)
    USING (siret)
GROUP BY creation_year, annee, mois
