SELECT annee, mois,
       CASE grouping(code_region, code_departement, code_commune)
           WHEN 0 THEN 'commune' WHEN 1 THEN 'departement' WHEN 3 THEN 'region' ELSE 'all'
       END AS geo_level,
       code_region, code_departement, code_commune,
       count(DISTINCT siret) AS establishments,
       count(DISTINCT siret) FILTER (caractere_employeur = 'Oui') AS employers,
       count(DISTINCT siren) AS legal_units
FROM active_rows
GROUP BY annee, mois, ROLLUP (code_region, code_departement, code_commune)
