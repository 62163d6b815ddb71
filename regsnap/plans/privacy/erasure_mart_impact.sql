SELECT code_commune, annee, mois, count(*) AS rows_before,
       count(*) FILTER (erased) AS rows_removed,
       rows_before - rows_removed AS rows_after,
       count(DISTINCT siren) FILTER (erased) AS units_removed
FROM (SELECT *, siren IN (SELECT siren FROM erasure_requests) AS erased FROM active_rows)
WHERE clean.commune IS NOT NULL
GROUP BY code_commune, annee, mois
HAVING rows_removed > 0
