WITH value_counts AS (
    SELECT column_name AS tested, value, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    SELECT 'file_id', file_id::VARCHAR, count(*) FROM raw_etablissements GROUP BY file_id
),
testable AS (
    SELECT column_name AS tested, column_type <> 'VARCHAR' AS is_number
    FROM (DESCRIBE raw_etablissements)
    WHERE column_type IN ('VARCHAR', 'INTEGER', 'BIGINT')
),
rules AS (
    SELECT *, (SELECT count(*) FROM raw_etablissements) AS total
    FROM quality_rules LEFT JOIN testable ON tested = lower(column_name)
),
counted AS (
    SELECT rule_id, kind, mostly, severity, total,
        CASE
            WHEN kind = 'row_count'
                THEN coalesce(total < min_value OR total > max_value, false)::INT
            WHEN tested IS NULL THEN NULL
            WHEN kind = 'not_null' THEN coalesce(sum(n) FILTER (value IS NULL), 0)
            WHEN kind = 'unique' THEN count(value) FILTER (n > 1)
            WHEN kind = 'accepted_values'
                THEN count(value) FILTER (list_contains(accepted, value) IS NOT true)
            WHEN kind = 'length' THEN coalesce(
                sum(n) FILTER (length(value) < min_value OR length(value) > max_value), 0)
            WHEN kind = 'between' AND is_number THEN coalesce(sum(n) FILTER (
                try_cast(value AS BIGINT) < min_value OR try_cast(value AS BIGINT) > max_value), 0)
        END::BIGINT AS failures
    FROM rules LEFT JOIN value_counts USING (tested)
    GROUP BY rule_id, kind, mostly, severity, total, tested, is_number, min_value, max_value
)
SELECT rule_id, failures,
       CASE WHEN failures IS NULL THEN 'error'
            WHEN failures = 0 OR (kind = 'not_null' AND (total - failures) / total >= mostly)
            THEN 'pass'
            WHEN severity = 'warn' THEN 'warn'
            ELSE 'fail' END AS status
FROM counted
