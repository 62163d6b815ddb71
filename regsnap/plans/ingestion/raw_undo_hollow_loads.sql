SELECT annee, mois, count(*) AS rows_before,
       count(*) FILTER (NOT bad_file) AS rows_after,
       count(DISTINCT file_id) FILTER (bad_file) AS files_removed,
       count(*) FILTER (is_hollow AND NOT bad_file) AS hollow_rows_left
FROM (SELECT *, bool_and(is_hollow) OVER (PARTITION BY file_id) AS bad_file FROM raw_rows)
GROUP BY annee, mois
