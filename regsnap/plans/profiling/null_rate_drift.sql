WITH months AS (
    SELECT column_name, origin.annee, origin.mois, count(*) AS n, count(*) - count(value) AS k
    FROM cells
    WHERE is_valid
    GROUP BY ALL
),
paired AS (
    SELECT *, lag(n) OVER in_time AS n0, lag(k) OVER in_time AS k0
    FROM months
    WINDOW in_time AS (PARTITION BY column_name ORDER BY annee, mois)
)
SELECT column_name, annee, mois, k / n AS null_rate, k0 / n0 AS previous_rate,
       coalesce(20 * abs(k::HUGEINT * n0 - k0::HUGEINT * n) > n::HUGEINT * n0, false) AS drifted
FROM paired
