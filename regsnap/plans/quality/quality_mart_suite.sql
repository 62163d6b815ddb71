WITH tests AS (
    SELECT count(*) AS rows_tested, unnest([
        ('code_postal_filled', count(*) - count(code_postal)),
        ('code_commune_filled', count(*) - count(code_commune)),
        ('code_postal_format', count(*) FILTER (code_postal NOT SIMILAR TO '[0-9]{5}')),
        ('code_commune_format', count(*) FILTER (code_commune NOT SIMILAR TO '[0-9]{5}')),
        ('grain', count(*) FILTER (copies > 1))
    ]) AS test
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY commune, code_postal, categorie_entreprise, code_commune, code_departement,
                         annee_snapshot, mois_snapshot
        ) AS copies
        FROM mart
    )
)
SELECT test[1] AS test_name, rows_tested, test[2] AS failures,
       if(failures > 0, 'fail', 'pass') AS status
FROM tests
