SELECT code_commune, annee, mois, count(*) AS nb_etablissements,
       count(*) FILTER (etablissement_siege = 'oui') AS nb_sieges,
       count(*) FILTER (caractere_employeur = 'Oui') AS nb_employeurs
FROM active_rows
WHERE clean.commune IS NOT NULL
GROUP BY code_commune, annee, mois
