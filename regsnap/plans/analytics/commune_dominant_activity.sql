WITH codes AS (
    SELECT code_commune, annee, mois, activite_principale_etab AS code, count(*) AS n
    FROM active_rows
    GROUP BY ALL
)
SELECT code_commune, annee, mois, sum(n)::BIGINT AS nb_etablissements,
       first(code ORDER BY n DESC, code) FILTER (code IS NOT NULL) AS naf_dominant,
       coalesce(max(n) FILTER (code IS NOT NULL), 0) AS dominant_rows,
       count(code) AS distinct_codes
FROM codes
GROUP BY code_commune, annee, mois
