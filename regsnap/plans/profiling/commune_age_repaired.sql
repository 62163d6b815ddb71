SELECT code_commune, annee, mois, count(*) AS row_count, count(created_on) AS parsed_rows,
       count(coalesce(created_on, epoch_day)) AS repaired_rows,
       avg(2026 - year(created_on)) AS mean_age_parsed,
       avg(2026 - year(coalesce(created_on, epoch_day))) AS mean_age_repaired
FROM active_rows
GROUP BY code_commune, annee, mois
