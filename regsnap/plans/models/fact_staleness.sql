WITH months AS (
    SELECT partition_annee_mois,
           count(*) FILTER (loaded_at < TIMESTAMP '2026-04-01') AS stored_rows,
           count(*) AS model_rows
    FROM valid_rows
    GROUP BY partition_annee_mois
)
SELECT *,
       CASE WHEN stored_rows = model_rows THEN 'current'
            WHEN stored_rows > 0 THEN 'stale'
            WHEN partition_annee_mois
                 < (SELECT max(partition_annee_mois) FROM months WHERE stored_rows > 0)
                THEN 'missed'
            ELSE 'pending' END AS state
FROM months
