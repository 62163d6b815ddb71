SELECT column_name, kind, 'error' AS severity,
       (SELECT count(*) FROM raw_etablissements) AS rows_tested,
       if(kind = 'not_null', count(row_id), count(DISTINCT value)) AS failures,
       if(failures > 0, 'fail', 'pass') AS status
FROM source_tests LEFT JOIN offending_cells USING (column_name, kind)
GROUP BY column_name, kind
