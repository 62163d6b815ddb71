WITH tests AS (
    SELECT count(*) AS rows_tested, unnest([
        ('*', 'row_count', (count(*) NOT BETWEEN 1000 AND 1000000)::BIGINT),
        ('etablissement_sk', 'not_null', count(*) - count(etablissement_sk)),
        ('siret', 'not_null', count(*) - count(siret)),
        ('siren', 'not_null', count(*) - count(siren)),
        ('etat_etablissement', 'not_null', count(*) - count(etat_etablissement)),
        ('annee_snapshot', 'not_null', count(*) - count(annee_snapshot)),
        ('mois_snapshot', 'not_null', count(*) - count(mois_snapshot)),
        ('partition_annee_mois', 'not_null', count(*) - count(partition_annee_mois)),
        ('dbt_loaded_at', 'not_null', 0),
        ('etablissement_sk', 'unique', count(DISTINCT etablissement_sk) FILTER (copies > 1)),
        ('siret', 'length', count(*) FILTER (length(siret) <> 14)),
        ('etat_etablissement', 'accepted_values',
         count(DISTINCT etat_etablissement) FILTER (etat_etablissement NOT IN ('Actif', 'Fermé'))),
        ('mois_snapshot', 'accepted_values',
         count(DISTINCT mois_snapshot) FILTER (mois_snapshot NOT BETWEEN 1 AND 12)),
        ('annee_snapshot', 'between', count(*) FILTER (annee_snapshot NOT BETWEEN 1901 AND 2100))
    ]) AS test
    FROM (SELECT *, count(*) OVER (PARTITION BY etablissement_sk) AS copies FROM fact)
)
SELECT test[1] AS column_name, test[2] AS kind, 'error' AS severity, rows_tested,
       test[3] AS failures, if(failures > 0, 'fail', 'pass') AS status
FROM tests
