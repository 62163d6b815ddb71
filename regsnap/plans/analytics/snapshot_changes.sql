WITH states AS (
    SELECT siret, month_no,
           {state: etat_admin_etab, activity: activite_principale_etab, place: code_commune} AS seen
    FROM winning_rows
),
months AS (
    SELECT DISTINCT annee, mois, month_no
    FROM winning_rows
    WHERE month_no - 1 IN (SELECT month_no FROM winning_rows)
),
pairs AS (
    SELECT siret, annee, mois, earlier.seen AS a, later.seen AS b
    FROM states later
    FULL JOIN (SELECT * REPLACE (month_no + 1 AS month_no) FROM states) earlier
        USING (siret, month_no)
    JOIN months USING (month_no)
)
SELECT siret, annee, mois,
       CASE WHEN a IS NULL THEN 'appeared'
            WHEN b IS NULL THEN 'vanished'
            WHEN a.state < b.state THEN 'closed'
            WHEN a.state > b.state THEN 'reopened'
            ELSE 'modified' END AS change_type,
       a IS NOT NULL AND b IS NOT NULL AND a.activity IS DISTINCT FROM b.activity
           AS activity_changed,
       a IS NOT NULL AND b IS NOT NULL AND a.place IS DISTINCT FROM b.place AS commune_changed
FROM pairs
WHERE a IS DISTINCT FROM b
