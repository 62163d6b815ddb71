WITH expectations AS (
    SELECT snapshot, count(*) AS rows_tested, unnest([
        ('etat_etablissement', 0.25, count(etat_etablissement)),
        ('code_postal', 0.25, count(code_postal)),
        ('date_creation_etab', 1.0, count(date_creation_etab))
    ]) AS expected
    FROM (SELECT *, unnest([partition_annee_mois, 'all']) AS snapshot FROM fact)
    GROUP BY snapshot
)
SELECT expected[1] AS column_name, snapshot, expected[2]::DOUBLE AS mostly, rows_tested,
       expected[3] AS filled_rows,
       if(filled_rows >= expected[2] * rows_tested, 'pass', 'warn') AS status
FROM expectations
