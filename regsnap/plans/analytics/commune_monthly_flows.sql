WITH stocks AS (
    SELECT DISTINCT code_commune, siret, month_no FROM active_rows WHERE code_commune IS NOT NULL
),
months AS (
    SELECT DISTINCT annee, mois, month_no
    FROM active_rows
    WHERE month_no - 1 IN (SELECT month_no FROM active_rows)
)
SELECT code_commune, annee, mois, count(was_there) AS previous_stock,
       count(*) - count(was_there) AS entries, count(*) - count(is_there) AS exits,
       count(is_there) AS stock
FROM (SELECT *, 1 AS is_there FROM stocks) later
FULL JOIN (SELECT * REPLACE (month_no + 1 AS month_no), 1 AS was_there FROM stocks) earlier
    USING (code_commune, siret, month_no)
JOIN months USING (month_no)
GROUP BY code_commune, annee, mois
