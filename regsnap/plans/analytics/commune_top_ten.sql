WITH communes AS (
    SELECT annee, mois, coalesce(clean.category, 'Non renseignée') AS category, code_commune,
           count(*) AS n
    FROM active_rows
    WHERE clean.commune IS NOT NULL AND code_commune IS NOT NULL
    GROUP BY ALL
)
SELECT annee, mois, category AS categorie_entreprise,
       row_number() OVER (PARTITION BY annee, mois, category ORDER BY n DESC, code_commune)::INT
           AS place,
       code_commune, n AS nb_etablissements,
       n / sum(n) OVER (PARTITION BY annee, mois, category) AS row_share
FROM communes
QUALIFY place <= 10
