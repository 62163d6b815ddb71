SELECT delivery, file_id,
       printf('%d-%02d', try_cast(annee AS INT), try_cast(mois AS INT)) AS partition_annee_mois,
       count(*) AS row_count, min(row_no) AS first_row_no
FROM delivered_rows
WHERE len(faults) = 0 AND length(siret) = 14
  AND try_cast(annee AS INT) <> 1900 AND try_cast(mois AS INT) BETWEEN 1 AND 12
  AND partition_annee_mois > '2026-08'
GROUP BY ALL
