SELECT annee, mois, count(*) AS row_count,
       count(created_on) AS etab_dates, count(unit_created_on) AS ul_dates,
       min(created_on) AS first_created, max(created_on) AS last_created
FROM raw_rows
GROUP BY annee, mois
