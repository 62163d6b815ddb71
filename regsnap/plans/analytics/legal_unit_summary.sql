SELECT siren, annee, mois, count(DISTINCT siret) AS establishments,
       count(DISTINCT code_commune) AS communes,
       count(DISTINCT siret) FILTER (caractere_employeur = 'Oui') AS employers,
       count(DISTINCT siret) FILTER (etablissement_siege = 'oui') AS head_offices,
       if(head_offices = 1, max(siret) FILTER (etablissement_siege = 'oui'), NULL)
           AS head_office_siret
FROM active_rows
WHERE siren IS NOT NULL
GROUP BY siren, annee, mois
