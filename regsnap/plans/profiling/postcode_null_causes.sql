WITH blamed AS (
    SELECT CASE WHEN clean.postcode IS NOT NULL THEN NULL
                WHEN etat_admin_etab IS NULL THEN 'structural'
                WHEN clean.diffusion = 'P' THEN 'restricted'
                ELSE 'unexplained' END AS found
    FROM valid_rows
),
counted AS (
    SELECT cause, (SELECT count(found) FROM blamed WHERE cause IN (found, 'total')) AS null_rows
    FROM (VALUES ('structural'), ('restricted'), ('unexplained'), ('total')) causes (cause)
)
SELECT cause, null_rows,
       floor(10000 * null_rows / (SELECT nullif(count(*), 0) FROM blamed) + 0.5) / 100 AS null_pct
FROM counted
