SELECT partition_annee_mois,
       count(*) FILTER (loaded_at < TIMESTAMP '2026-04-01') AS rows_before,
       count(*) AS rows_after,
       count(DISTINCT siret) AS sirets_after,
       rows_after > rows_before AS reloaded
FROM valid_rows
GROUP BY partition_annee_mois
HAVING rows_before > 0
