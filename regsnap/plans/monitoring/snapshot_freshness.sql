WITH months AS (
    SELECT annee, mois, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM raw_etablissements
    WHERE annee BETWEEN 1901 AND 2100 AND mois BETWEEN 1 AND 12
    GROUP BY annee, mois
)
SELECT *,
       (first_loaded_at::DATE - last_day(make_date(annee, mois, 1)))::INT AS days_to_first,
       (last_loaded_at::DATE - last_day(make_date(annee, mois, 1)))::INT AS days_to_last,
       EXISTS (
           FROM months later
           WHERE later.annee * 12 + later.mois > m.annee * 12 + m.mois
             AND later.first_loaded_at < m.first_loaded_at
       ) AS overtaken
FROM months m
