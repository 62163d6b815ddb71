SELECT siren, siret, annee, mois, file_id,
       length(siret) IS DISTINCT FROM 14 AS bad_siret,
       coalesce(annee, 1900) = 1900 AS bad_year,
       coalesce(mois, 0) NOT BETWEEN 1 AND 12 AS bad_month,
       CASE WHEN bad_siret THEN 'siret' WHEN bad_year THEN 'year' ELSE 'month' END AS reason
FROM raw_rows
WHERE NOT is_valid
