WITH spellings AS (
    SELECT code_commune, commune, count(*) AS row_count
    FROM fact
    WHERE code_commune IS NOT NULL AND commune IS NOT NULL
    GROUP BY code_commune, commune
)
SELECT *, first(commune) OVER by_use AS usual_name, first(row_count) OVER by_use AS usual_rows
FROM spellings
WINDOW by_use AS (PARTITION BY code_commune ORDER BY row_count DESC, commune)
QUALIFY commune <> usual_name
