SELECT column_name, count(row_id) AS row_count, count(row_id) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') IN ('', '[ND]')) AS placeholder_rows,
       floor(10000 * null_rows / nullif(row_count, 0) + 0.5) / 100 AS null_pct
FROM (DESCRIBE SELECT * EXCLUDE (file_id, loaded_at) FROM raw_etablissements)
LEFT JOIN (FROM cells WHERE is_valid) USING (column_name)
GROUP BY column_name
