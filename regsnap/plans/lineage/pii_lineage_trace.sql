WITH RECURSIVE edges AS (
    FROM column_lineage WHERE target_column_id IN (SELECT column_id FROM model_columns)
),
reach (origin, column_id, hops) USING KEY (origin, column_id) AS (
    SELECT column_id, column_id, 0 FROM model_columns WHERE layer = 'raw' AND pii
    UNION ALL
    SELECT DISTINCT r.origin, e.target_column_id, r.hops + 1
    FROM reach r
    JOIN edges e ON e.source_column_id = r.column_id
    ANTI JOIN recurring.reach seen ON seen.origin = r.origin AND seen.column_id = e.target_column_id
)
SELECT column_id, model_name, column_name, min(hops) AS hops, count(*) AS origin_count,
       pii IS NOT true AS tag_missing
FROM reach JOIN model_columns USING (column_id)
GROUP BY column_id, model_name, column_name, pii
