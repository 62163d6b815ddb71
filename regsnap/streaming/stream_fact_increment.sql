SELECT partition_annee_mois, min(load_date) FILTER (on_time) AS loaded_on,
       count(*) FILTER (on_time) AS rows_loaded, count(*) FILTER (NOT on_time) AS rows_missed
FROM (SELECT *, partition_annee_mois > coalesce(high_water, '') AS on_time FROM judged_rows)
GROUP BY partition_annee_mois
