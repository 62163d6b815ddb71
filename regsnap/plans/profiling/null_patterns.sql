WITH patterns AS (
    SELECT origin.file_id, count(*) - count(value) AS null_count,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (value IS NULL), '')
               AS null_columns
    FROM cells
    WHERE is_valid
    GROUP BY row_id, origin.file_id
)
SELECT null_columns, null_count::INT AS null_count, count(*) AS row_count,
       count(DISTINCT file_id) AS file_count,
       count(*) / (SELECT count(*) FROM valid_rows) AS row_share
FROM patterns
GROUP BY null_columns, null_count
