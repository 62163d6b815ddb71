WITH declared AS (SELECT DISTINCT model_name, column_name, kind FROM test_results),
judged AS (
    SELECT *, EXISTS (
        FROM declared d WHERE d.model_name = c.model_name AND d.column_name = c.column_name
    ) AS tested
    FROM model_columns c
)
SELECT model_name,
       (SELECT count(*) FROM declared d WHERE d.model_name = judged.model_name) AS tests,
       count(*) AS column_count,
       count(*) FILTER (tested) AS tested_columns,
       count(*) FILTER (pii AND NOT tested) AS untested_pii_columns
FROM judged
GROUP BY model_name
