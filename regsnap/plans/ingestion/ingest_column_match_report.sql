WITH layouts AS (
    SELECT 'typed' AS delivery, column_name, column_type FROM (DESCRIBE delivery_typed)
    UNION ALL SELECT 'text', column_name, column_type FROM (DESCRIBE delivery_text)
    UNION ALL SELECT 'renamed', column_name, column_type FROM (DESCRIBE delivery_renamed)
),
wanted AS (
    SELECT unnest(['typed', 'text', 'renamed']) AS delivery, column_name, column_type
    FROM (DESCRIBE raw_etablissements)
),
outcomes AS (
    SELECT delivery, column_name,
           CASE WHEN l.column_type IS NULL THEN 'missing'
                WHEN w.column_type IS NULL THEN 'extra'
                WHEN l.column_type = w.column_type THEN 'same'
                ELSE 'converted' END AS outcome
    FROM layouts l FULL JOIN wanted w USING (delivery, column_name)
),
delivered_cells AS (
    FROM delivered_text
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (delivery, file_id, row_no)))
)
SELECT delivery, file_id::BIGINT AS file_id, column_name, outcome,
       count(*) AS file_rows, count(value) AS filled_rows
FROM delivered_cells JOIN outcomes USING (delivery, column_name)
GROUP BY ALL
