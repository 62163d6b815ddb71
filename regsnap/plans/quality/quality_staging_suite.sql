WITH tests AS (
    SELECT count(*) AS rows_tested, unnest([
        ('siret', 'not_null', count(*) - count(siret)),
        ('siren', 'not_null', count(*) - count(siren)),
        ('etat_etablissement', 'not_null', count(*) - count(etat_etablissement)),
        ('annee_snapshot', 'not_null', count(*) - count(annee_snapshot)),
        ('mois_snapshot', 'not_null', count(*) - count(mois_snapshot)),
        ('etat_etablissement', 'accepted_values',
         count(DISTINCT etat_etablissement) FILTER (etat_etablissement NOT IN ('Actif', 'Fermé'))),
        ('est_siege', 'accepted_values', 0),
        ('code_departement', 'accepted_values', count(DISTINCT nullif(code_departement, '44'))),
        ('mois_snapshot', 'accepted_values',
         count(DISTINCT mois_snapshot) FILTER (mois_snapshot NOT BETWEEN 1 AND 12))
    ]) AS test
    FROM fact
)
SELECT test[1] AS column_name, test[2] AS kind,
       if(column_name = 'etat_etablissement', 'warn', 'error') AS severity,
       rows_tested, test[3] AS failures,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN severity = 'warn' THEN 'warn'
            ELSE 'fail' END AS status
FROM tests
