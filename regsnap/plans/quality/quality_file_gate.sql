WITH errors AS (
    SELECT origin.file_id, count(DISTINCT row_id) AS n FROM offending_cells GROUP BY ALL
)
SELECT file_id, count(*) AS row_count, coalesce(n, 0) AS error_rows,
       count(*) - count(etat_admin_etab) AS stateless_rows,
       CASE WHEN n > 0 THEN 'hold'
            WHEN 4 * count(etat_admin_etab) < count(*) THEN 'warn'
            ELSE 'publish' END AS decision
FROM raw_etablissements LEFT JOIN errors USING (file_id)
GROUP BY file_id, n
