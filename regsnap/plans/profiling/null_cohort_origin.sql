SELECT file_id, count(*) AS row_count, count(*) FILTER (is_hollow) AS hollow_rows,
       count(*) FILTER (is_hollow AND has_twin) AS with_twin,
       hollow_rows - with_twin AS without_twin
FROM (
    SELECT file_id, is_hollow, EXISTS (
        FROM valid_rows t WHERE NOT t.is_hollow AND t.siret = v.siret AND t.month_no = v.month_no
    ) AS has_twin
    FROM valid_rows v
)
GROUP BY file_id
HAVING hollow_rows > 0
