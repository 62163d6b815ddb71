WITH counts AS (
    SELECT column_name AS source_column,
           count(*) FILTER (clear) AS clear_rows,
           count(DISTINCT value) FILTER (clear) AS clear_values,
           count(DISTINCT origin.siren) FILTER (clear) AS legal_units
    FROM (DESCRIBE SELECT * EXCLUDE (file_id, loaded_at) FROM raw_etablissements)
    LEFT JOIN (SELECT *, trim(value, ' ') NOT IN ('', '[ND]', '[EFFACE]') AS clear FROM cells)
        USING (column_name)
    GROUP BY column_name
)
SELECT column_id, column_name, rgpd_category, clear_rows, clear_values, legal_units
FROM model_columns LEFT JOIN counts ON source_column = lower(column_name)
WHERE model_name = 'raw_etablissements' AND pii
