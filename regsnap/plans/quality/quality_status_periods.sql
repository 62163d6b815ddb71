WITH flagged AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY model_name, column_name, kind ORDER BY detected_at, result_id
    ) AS opens
    FROM (SELECT DISTINCT * FROM test_results)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY model_name, column_name, kind ORDER BY detected_at, result_id
    )::INT AS period_no
    FROM flagged
)
SELECT model_name, column_name, kind, period_no, status,
       min(detected_at) AS first_at, max(detected_at) AS last_at,
       count(*) AS results, max(failures) AS max_failures,
       period_no = max(period_no) OVER (PARTITION BY model_name, column_name, kind) AS is_latest
FROM numbered
GROUP BY model_name, column_name, kind, period_no, status
