WITH classified AS (
    SELECT origin.file_id, column_name,
           CASE WHEN value IS NULL THEN 'null'
                WHEN length(value) = 10 AND try_cast(value AS DATE)::VARCHAR = value THEN 'parsed'
                WHEN value SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN 'impossible'
                WHEN trim(value, ' ') IN ('', '[ND]') THEN 'placeholder'
                WHEN value SIMILAR TO '-?[0-9]+' THEN 'number'
                ELSE 'other' END AS found
    FROM cells
    WHERE is_valid
      AND column_name IN ('date_creation_etab_parsed', 'date_fermeture_etab', 'date_creation_ul')
)
SELECT file_id, column_name,
       count(*) FILTER (found = 'null') AS null_rows,
       count(*) FILTER (found = 'parsed') AS parsed_rows,
       count(*) FILTER (found = 'impossible') AS impossible_rows,
       count(*) FILTER (found = 'placeholder') AS placeholder_rows,
       count(*) FILTER (found = 'number') AS number_rows,
       count(*) FILTER (found = 'other') AS other_rows
FROM classified
GROUP BY file_id, column_name
