WITH RECURSIVE latest AS (
    FROM test_results
    QUALIFY row_number() OVER (
        PARTITION BY model_name, column_name, kind ORDER BY detected_at DESC, result_id DESC
    ) = 1
),
feeds AS (
    SELECT DISTINCT s.model_name AS feeder, t.model_name AS fed
    FROM column_lineage
    JOIN model_columns s ON s.column_id = source_column_id
    JOIN model_columns t ON t.column_id = target_column_id
),
reach (model_name, hops, nearest_failing) USING KEY (model_name) AS (
    SELECT DISTINCT model_name, 0, model_name
    FROM latest
    WHERE status IN ('fail', 'error') AND model_name IN (SELECT model_name FROM model_columns)
    UNION ALL
    SELECT fed, min(r.hops) + 1, min(r.nearest_failing)
    FROM reach r
    JOIN feeds ON feeder = r.model_name
    ANTI JOIN recurring.reach seen ON seen.model_name = fed
    GROUP BY fed
)
SELECT * FROM reach
